-- uses: pair_days, ohlc_bars
WITH minutes AS (
  SELECT pair_id, symbol_a, symbol_b, date, venue,
         unnest(CASE WHEN session_open BETWEEN 0 AND session_close AND session_close <= 1439
                     THEN generate_series(session_open, session_close)
                     ELSE generate_series(991, 1379) END) AS day_minute
  FROM pair_days LEFT JOIN instruments ON symbol = symbol_a
), slots AS (
  SELECT m.*, date + to_minutes(day_minute) AS datetime_utc
  FROM minutes m ANTI JOIN venue_closures c
    ON c.venue = m.venue AND closure_date = date AND day_minute > coalesce(last_minute, -1)
), sourced AS (
  SELECT s.*,
         max(a.datetime_utc) OVER recent AS a_source, max(b.datetime_utc) OVER recent AS b_source
  FROM slots s
  LEFT JOIN ohlc_bars a ON a.symbol = symbol_a AND a.datetime_utc = s.datetime_utc
  LEFT JOIN ohlc_bars b ON b.symbol = symbol_b AND b.datetime_utc = s.datetime_utc
  WINDOW recent AS (PARTITION BY pair_id ORDER BY s.datetime_utc ROWS 5 PRECEDING)
)
SELECT pair_id, s.datetime_utc,
       a.open AS a_open, a.high AS a_high, a.low AS a_low, a.close AS a_close,
       a.bid AS a_bid, a.ask AS a_ask, a.spread AS a_spread,
       b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close,
       b.bid AS b_bid, b.ask AS b_ask, b.spread AS b_spread
FROM sourced s
JOIN ohlc_bars a ON a.symbol = symbol_a AND a.datetime_utc = a_source
JOIN ohlc_bars b ON b.symbol = symbol_b AND b.datetime_utc = b_source
