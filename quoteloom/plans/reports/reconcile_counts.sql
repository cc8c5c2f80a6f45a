-- uses: quoted_pairs, sync_strict, sync_session, lost_timestamps, added_timestamps
WITH counted AS (
  SELECT pair_id,
         (SELECT count(*) FROM sync_strict WHERE pair_id = p.pair_id) AS strict_rows,
         (SELECT count(*) FROM sync_session WHERE pair_id = p.pair_id) AS session_rows,
         (SELECT count(*) FROM lost_timestamps WHERE pair_id = p.pair_id) AS lost,
         (SELECT count(*) FROM added_timestamps WHERE pair_id = p.pair_id) AS added,
         (SELECT count(DISTINCT datetime_utc) FROM sync_strict WHERE pair_id = p.pair_id) AS times
  FROM quoted_pairs p
)
SELECT pair_id, strict_rows, session_rows, strict_rows - session_rows AS row_diff, lost, added,
       strict_rows - times AS duplicates
FROM counted
