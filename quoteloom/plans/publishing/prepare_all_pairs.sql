-- uses: quoted_pairs, sync_strict, sync_session
-- replaces: standardize_ticks with ticks_in_store
WITH written AS (
  SELECT pair_id, (SELECT count(*) FROM sync_strict WHERE pair_id = p.pair_id) AS strict_rows,
         count(datetime_utc) AS session_rows,
         min(datetime_utc) AS first_slot, max(datetime_utc) AS last_slot
  FROM quoted_pairs p LEFT JOIN sync_session USING (pair_id)
  GROUP BY pair_id
)
SELECT pair_id,
       CASE WHEN symbol_a IS NULL OR symbol_b IS NULL OR symbol_a = symbol_b THEN 'invalid'
            WHEN strict_rows IS NULL THEN 'no_data' ELSE 'written' END AS status,
       strict_rows, session_rows, first_slot, last_slot
FROM symbol_pairs LEFT JOIN written USING (pair_id)
