-- uses: sync_session
SELECT pair_id, datetime_utc::DATE AS date,
       a_spread / a_close AS a_cost, b_spread / b_close AS b_cost,
       ln(a_close) AS y, lag(y) OVER w AS y1, lag(y, 2) OVER w AS y2,
       ln(b_close) AS x, lag(x) OVER w AS x1, lag(x, 2) OVER w AS x2,
       datetime_utc - lag(datetime_utc, 2) OVER w = INTERVAL 2 MINUTE AS observed
FROM sync_session
WINDOW w AS (PARTITION BY pair_id ORDER BY datetime_utc)
