-- uses: dedup_ticks
WITH quantiles AS (
  SELECT symbol, unnest([950, 990, 999]) AS permille,
         unnest(quantile_cont(spread, [0.95, 0.99, 0.999]::DOUBLE[])) AS quantile_spread
  FROM dedup_ticks
  GROUP BY symbol
), settings AS (
  SELECT *, multiplier_pct / 100 * quantile_spread AS threshold
  FROM (SELECT *, unnest([250, 500, 1000]) AS multiplier_pct FROM quantiles)
)
SELECT symbol, permille, multiplier_pct, threshold,
       count(*) FILTER (spread < threshold) AS kept,
       count(*) FILTER (spread >= threshold) AS dropped
FROM settings JOIN dedup_ticks USING (symbol)
GROUP BY ALL
