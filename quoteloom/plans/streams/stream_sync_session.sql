-- uses: sync_session
-- replaces: spread_threshold with history_thresholds
SELECT * FROM sync_session
