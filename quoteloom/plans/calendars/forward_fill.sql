-- uses: spanned_days, ohlc_bars
WITH slots AS (
  SELECT symbol, date + to_minutes(unnest(generate_series(991, 1379))) AS datetime_utc
  FROM spanned_days
  WHERE trading
), sourced AS (
  SELECT symbol, slots.datetime_utc,
         max(bars.datetime_utc)
           OVER (PARTITION BY symbol ORDER BY slots.datetime_utc ROWS 5 PRECEDING) AS source_utc
  FROM slots LEFT JOIN ohlc_bars bars USING (symbol, datetime_utc)
)
SELECT s.symbol, s.datetime_utc,
       CASE WHEN source_utc = s.datetime_utc THEN 'real'
            WHEN source_utc IS NULL THEN 'missing' ELSE 'filled' END AS state,
       source_utc, open, high, low, close, bid, ask, spread
FROM sourced s LEFT JOIN ohlc_bars b ON b.symbol = s.symbol AND b.datetime_utc = source_utc
