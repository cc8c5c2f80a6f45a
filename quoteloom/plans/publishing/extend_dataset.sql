-- uses: sync_session
-- replaces: spread_threshold with first_run_thresholds
SELECT * FROM sync_session
