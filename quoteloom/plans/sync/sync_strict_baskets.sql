-- uses: basket_legs, sync_strict, ohlc_bars
SELECT pair_id, datetime_utc, leg, symbol, open, high, low, close, bid, ask, spread
FROM sync_strict JOIN basket_legs USING (pair_id) LEFT JOIN ohlc_bars USING (symbol, datetime_utc)
