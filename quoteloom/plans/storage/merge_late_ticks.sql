-- uses: latest_versions
WITH merged AS (
  SELECT symbol, epoch_ms(coalesce(t.time_msc, s.time_msc))::DATE AS date,
         CASE WHEN s.time_msc IS NULL THEN 'inserted'
              WHEN t.time_msc IS NULL THEN 'retained'
              WHEN (s.time_msc, s.bid, s.ask, s.last_price, s.volume, s.flags) IS DISTINCT FROM
                   (t.time_msc, t.bid, t.ask, t.last_price, t.volume, t.flags) THEN 'updated'
              ELSE 'unchanged' END AS action
  FROM latest_versions s FULL JOIN (SELECT DISTINCT * FROM ticks) t USING (symbol, seq)
)
SELECT symbol, date, count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated,
       count(*) FILTER (action = 'unchanged') AS unchanged,
       count(*) FILTER (action = 'retained') AS retained, count(*) AS tick_rows
FROM merged
GROUP BY symbol, date
