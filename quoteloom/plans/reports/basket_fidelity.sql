-- uses: basket_legs, sync_strict_baskets, sync_session_baskets, ohlc_bars
WITH kept AS (
  SELECT pair_id, sync, leg, t.close IS NULL AS missing, own.close IS NOT NULL AS quoted
  FROM (SELECT 'strict' AS sync, * FROM sync_strict_baskets
        UNION ALL SELECT 'session', * FROM sync_session_baskets) t
  LEFT JOIN ohlc_bars own USING (symbol, datetime_utc)
)
SELECT pair_id, sync, leg, symbol, count(quoted) AS total_rows,
       count(*) FILTER (quoted) AS real_rows,
       count(*) FILTER (NOT quoted AND NOT missing) AS filled_rows,
       count(*) FILTER (missing) AS missing_rows,
       real_rows / nullif(total_rows, 0) * 100 AS fidelity_pct
FROM (SELECT *, unnest(['strict', 'session']) AS sync FROM basket_legs)
LEFT JOIN kept USING (pair_id, sync, leg)
GROUP BY pair_id, sync, leg, symbol
