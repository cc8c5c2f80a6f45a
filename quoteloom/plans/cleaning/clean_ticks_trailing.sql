-- uses: dedup_ticks
WITH numbered AS (
  SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY datetime_utc::DATE) AS quoted_day
  FROM dedup_ticks
), thresholds AS (
  SELECT symbol, judged AS quoted_day, 5 * quantile_cont(spread, 0.99::DOUBLE) AS threshold
  FROM (SELECT symbol, spread, quoted_day + unnest(range(1, 6)) AS judged FROM numbered)
  GROUP BY symbol, judged
)
SELECT symbol, datetime_utc, bid, ask, spread, threshold
FROM numbered LEFT JOIN thresholds USING (symbol, quoted_day)
WHERE threshold IS NULL OR spread < threshold
