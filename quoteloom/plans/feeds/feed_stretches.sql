-- uses: account_ticks
WITH minutes AS (
  SELECT *, quoted - lag(quoted) OVER (PARTITION BY account, symbol ORDER BY quoted) AS pause
  FROM (SELECT DISTINCT account, symbol, date_trunc('minute', quoted) AS quoted FROM account_ticks)
), numbered AS (
  SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
              OVER (PARTITION BY account, symbol ORDER BY quoted) AS stretch
  FROM minutes
)
SELECT account, symbol, min(quoted) AS first_minute, max(quoted) AS last_minute,
       count(*)::INT AS quoted_minutes
FROM numbered
GROUP BY account, symbol, quoted::DATE, stretch
