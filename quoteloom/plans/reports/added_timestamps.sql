-- uses: pair_slots, sync_strict
SELECT pair_id, datetime_utc, a_age::INT AS a_age, b_age::INT AS b_age
FROM pair_slots ANTI JOIN sync_strict USING (pair_id, datetime_utc)
WHERE a_age <= 5 AND b_age <= 5
