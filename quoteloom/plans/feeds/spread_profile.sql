-- uses: clean_ticks
WITH weighted AS (
  SELECT *, lead(epoch_ms(datetime_utc)) OVER (PARTITION BY symbol ORDER BY datetime_utc) AS ends,
         least(60000, ends - epoch_ms(datetime_utc)) AS weight
  FROM clean_ticks
)
SELECT symbol, hour(datetime_utc)::INT AS hour_utc, count(*) AS tick_count,
       median(spread) AS median_spread, avg(10000 * spread / ((bid + ask) / 2)) AS mean_spread_bp,
       sum(spread * weight) / sum(weight) AS weighted_spread
FROM weighted
GROUP BY ALL
