-- uses: sync_session, raw_baseline
SELECT pair_id, datetime_utc, a_close, b_close,
       a_raw IS NOT NULL AS a_real, b_raw IS NOT NULL AS b_real
FROM sync_session LEFT JOIN raw_baseline USING (pair_id, datetime_utc)
