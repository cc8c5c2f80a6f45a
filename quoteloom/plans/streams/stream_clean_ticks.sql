-- uses: clean_ticks
-- replaces: spread_threshold with history_thresholds
SELECT * FROM clean_ticks
