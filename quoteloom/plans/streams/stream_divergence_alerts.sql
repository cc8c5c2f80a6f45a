-- uses: rolling_zscore
-- replaces: spread_threshold with history_thresholds
SELECT * FROM rolling_zscore WHERE abs(zscore) >= 3
