-- uses: sync_strict
-- replaces: spread_threshold with history_thresholds
SELECT * FROM sync_strict
