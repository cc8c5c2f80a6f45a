-- uses: clean_ticks
WITH closes AS (
  SELECT symbol, time_bucket(INTERVAL 5 MINUTE, datetime_utc) AS bucket,
         arg_max((bid + ask) / 2, datetime_utc) AS close
  FROM clean_ticks
  GROUP BY ALL
)
SELECT t.symbol, t.bucket, t.close / p.close - 1 AS value
FROM closes t JOIN closes p ON p.symbol = t.symbol AND p.bucket = t.bucket - INTERVAL 5 MINUTE
