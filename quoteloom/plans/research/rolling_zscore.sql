-- uses: sync_session
SELECT *, CASE WHEN count(*) OVER w = 60 AND stddev_samp(log_ratio) OVER w >= 1e-9
               THEN (log_ratio - avg(log_ratio) OVER w) / stddev_samp(log_ratio) OVER w
          END AS zscore
FROM (SELECT pair_id, datetime_utc, ln(a_close / b_close) AS log_ratio FROM sync_session)
WINDOW w AS (PARTITION BY pair_id ORDER BY datetime_utc ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
