-- uses: clean_ticks
WITH mids AS (
  SELECT symbol, datetime_utc, (bid + ask) / 2 AS mid,
         lag(mid) OVER w AS previous_mid, lead(mid) OVER w AS next_mid
  FROM clean_ticks
  WINDOW w AS (PARTITION BY symbol ORDER BY datetime_utc)
)
SELECT symbol, datetime_utc,
       CASE WHEN mid > 1.005 * previous_mid AND mid > 1.005 * next_mid THEN 'up'
            WHEN mid < 0.995 * previous_mid AND mid < 0.995 * next_mid THEN 'down' END AS direction,
       mid, previous_mid, next_mid
FROM mids
WHERE direction IS NOT NULL
