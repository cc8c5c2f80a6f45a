-- Every slot of each pair's grid, with the time and the age of each leg's latest bar.
-- uses: pair_days, ohlc_bars
WITH slots AS (
  SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY datetime_utc) AS slot
  FROM (SELECT *, date + to_minutes(unnest(generate_series(991, 1379))) AS datetime_utc
        FROM pair_days WHERE trading)
)
SELECT s.*,
       max(a.datetime_utc) OVER so_far AS a_source, max(b.datetime_utc) OVER so_far AS b_source,
       slot - max(slot) FILTER (a.symbol IS NOT NULL) OVER so_far AS a_age,
       slot - max(slot) FILTER (b.symbol IS NOT NULL) OVER so_far AS b_age
FROM slots s
LEFT JOIN ohlc_bars a ON a.symbol = symbol_a AND a.datetime_utc = s.datetime_utc
LEFT JOIN ohlc_bars b ON b.symbol = symbol_b AND b.datetime_utc = s.datetime_utc
WINDOW so_far AS (PARTITION BY pair_id ORDER BY slot)
