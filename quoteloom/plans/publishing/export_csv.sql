-- uses: quoted_pairs, sync_strict, sync_session
WITH outputs AS (
  SELECT pair_id, unnest(['strict', 'session']) AS sync,
         format('datetime_utc,{0}_open,{0}_high,{0}_low,{0}_close,{0}_bid,{0}_ask,{0}_spread,'
                || '{1}_open,{1}_high,{1}_low,{1}_close,{1}_bid,{1}_ask,{1}_spread',
                symbol_a, symbol_b) AS header
  FROM quoted_pairs
)
SELECT pair_id, sync, header, count(datetime_utc) AS data_rows,
       strftime(min(datetime_utc), '%Y-%m-%d %H:%M:%S+00:00') AS first_time,
       strftime(max(datetime_utc), '%Y-%m-%d %H:%M:%S+00:00') AS last_time,
       sum(a_close + b_close) AS close_sum
FROM outputs
LEFT JOIN (SELECT 'strict' AS sync, * FROM sync_strict
           UNION ALL
           SELECT 'session', * FROM sync_session)
  USING (pair_id, sync)
GROUP BY pair_id, sync, header
