-- uses: pair_slots, ohlc_bars
SELECT pair_id, s.datetime_utc,
       a.open AS a_open, a.high AS a_high, a.low AS a_low, a.close AS a_close,
       a.bid AS a_bid, a.ask AS a_ask, a.spread AS a_spread,
       b.open AS b_open, b.high AS b_high, b.low AS b_low, b.close AS b_close,
       b.bid AS b_bid, b.ask AS b_ask, b.spread AS b_spread
FROM pair_slots s
JOIN ohlc_bars a ON a.symbol = symbol_a AND a.datetime_utc = a_source
JOIN ohlc_bars b ON b.symbol = symbol_b AND b.datetime_utc = b_source
WHERE a_age <= 5 AND b_age <= 5
