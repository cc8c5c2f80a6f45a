-- uses: sync_session, pair_slots
SELECT sync_session.*
FROM sync_session JOIN pair_slots USING (pair_id, datetime_utc)
WHERE a_source::DATE = date AND b_source::DATE = date
