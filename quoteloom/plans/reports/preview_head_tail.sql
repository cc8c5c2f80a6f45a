-- uses: sync_session
WITH ends AS (
  (SELECT 'head' AS side, * FROM sync_session
   QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY datetime_utc) <= 5)
  UNION ALL
  (SELECT 'tail', * FROM sync_session
   QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY datetime_utc DESC) <= 5)
)
SELECT pair_id, side,
       row_number() OVER (PARTITION BY pair_id, side ORDER BY datetime_utc)::INT AS position,
       * EXCLUDE (pair_id, side)
FROM ends
