-- uses: ohlc_bars
-- replaces: spread_threshold with history_thresholds
SELECT * FROM ohlc_bars
