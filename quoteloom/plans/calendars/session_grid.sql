-- uses: spanned_days
WITH slots AS (
  SELECT date + to_minutes(unnest(generate_series(991, 1379))) AS datetime_utc, date
  FROM (SELECT DISTINCT date FROM spanned_days WHERE trading)
)
SELECT *, row_number() OVER (ORDER BY datetime_utc) - 1 AS slot FROM slots
