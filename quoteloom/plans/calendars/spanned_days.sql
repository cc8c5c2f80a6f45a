-- uses: clean_ticks, federal_holidays
WITH days AS (
  SELECT symbol,
         unnest(generate_series(min(datetime_utc)::DATE, max(datetime_utc)::DATE, INTERVAL 1 DAY))
           ::DATE AS date
  FROM clean_ticks
  GROUP BY symbol
)
SELECT *, date NOT IN (SELECT date FROM federal_holidays WHERE closed) AS trading FROM days
