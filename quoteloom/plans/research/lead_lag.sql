-- uses: quoted_pairs, ohlc_bars
WITH returns AS (
  SELECT t.symbol, t.datetime_utc, t.close / p.close - 1 AS value
  FROM ohlc_bars t
  JOIN ohlc_bars p ON p.symbol = t.symbol AND p.datetime_utc = t.datetime_utc - INTERVAL 1 MINUTE
), lags AS (
  SELECT *, unnest(range(-5, 6))::INT AS lag_minutes FROM quoted_pairs
), matched AS (
  SELECT pair_id, lag_minutes, a.value AS a, b.value AS b
  FROM lags
  JOIN returns a ON a.symbol = symbol_a
  JOIN returns b
    ON b.symbol = symbol_b AND b.datetime_utc = a.datetime_utc + to_minutes(lag_minutes)
)
SELECT pair_id, lag_minutes, count(a) AS observations,
       CASE WHEN count(a) >= 30 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END
         AS correlation
FROM lags LEFT JOIN matched USING (pair_id, lag_minutes)
GROUP BY pair_id, lag_minutes
