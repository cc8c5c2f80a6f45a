-- uses: basket_legs, spanned_days, ohlc_bars
WITH legs AS (FROM basket_legs), slots AS (
  SELECT pair_id, date + to_minutes(unnest(generate_series(991, 1379))) AS datetime_utc
  FROM (SELECT DISTINCT pair_id, date FROM legs JOIN spanned_days USING (symbol) WHERE trading)
), sourced AS (
  SELECT pair_id, slots.datetime_utc, leg, symbol,
         max(bars.datetime_utc)
           OVER (PARTITION BY pair_id, leg ORDER BY slots.datetime_utc ROWS 5 PRECEDING) AS source
  FROM slots JOIN legs USING (pair_id) LEFT JOIN ohlc_bars bars USING (symbol, datetime_utc)
)
SELECT pair_id, s.datetime_utc, leg, s.symbol, open, high, low, close, bid, ask, spread
FROM sourced s LEFT JOIN ohlc_bars b ON b.symbol = s.symbol AND b.datetime_utc = source
QUALIFY count(source) FILTER (leg <= 2) OVER (PARTITION BY pair_id, s.datetime_utc) = 2
