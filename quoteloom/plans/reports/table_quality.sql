-- uses: sync_strict, sync_session, pair_slots, quoted_pairs
WITH both_tables AS (
  SELECT pair_id, 'strict' AS sync, a_close, b_close, 0 AS a_age, 0 AS b_age FROM sync_strict
  UNION ALL
  SELECT pair_id, 'session', a_close, b_close, a_age, b_age
  FROM sync_session JOIN pair_slots USING (pair_id, datetime_utc)
)
SELECT pair_id, sync, symbol_a, symbol_b, count(a_close) AS total_rows,
       count(*) FILTER (a_age = 0) AS a_real, count(*) FILTER (b_age = 0) AS b_real,
       CASE WHEN count(DISTINCT a_close) > 1 AND count(DISTINCT b_close) > 1
            THEN corr(a_close, b_close) END AS correlation
FROM (SELECT *, unnest(['strict', 'session']) AS sync FROM quoted_pairs)
LEFT JOIN both_tables USING (pair_id, sync)
GROUP BY pair_id, sync, symbol_a, symbol_b
