-- uses: forward_fill, ohlc_bars
SELECT * EXCLUDE (tick_count)
FROM (SELECT symbol, datetime_utc FROM forward_fill)
LEFT JOIN ohlc_bars USING (symbol, datetime_utc)
