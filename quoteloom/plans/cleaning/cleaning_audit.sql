-- uses: spread_threshold
WITH checked AS (
  SELECT *, CASE WHEN NOT coalesce(isfinite(bid) AND isfinite(ask), false) THEN 'missing'
                 WHEN NOT (bid > 0 AND ask >= bid) THEN 'invalid' END AS fault
  FROM ticks
), classed AS (
  SELECT symbol, epoch_ms(time_msc)::DATE AS date,
         CASE WHEN fault IS NOT NULL THEN fault
              WHEN row_number() OVER (PARTITION BY symbol, time_msc, fault ORDER BY seq DESC) > 1
                THEN 'duplicate'
              WHEN ask - bid >= threshold THEN 'spike'
              ELSE 'kept' END AS class
  FROM checked LEFT JOIN spread_threshold USING (symbol)
)
SELECT symbol, date, count(*) AS raw_rows,
       count(*) FILTER (class = 'missing') AS missing,
       count(*) FILTER (class = 'invalid') AS invalid,
       count(*) FILTER (class = 'duplicate') AS duplicate,
       count(*) FILTER (class = 'spike') AS spike,
       count(*) FILTER (class = 'kept') AS kept
FROM classed
GROUP BY symbol, date
