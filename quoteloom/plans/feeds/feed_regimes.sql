-- uses: account_ticks
WITH days AS (
  SELECT account, symbol, quoted::DATE AS date,
         strftime(time_bucket(INTERVAL 15 MINUTE, min(quoted)), '%H:%M') AS opens,
         strftime(time_bucket(INTERVAL 15 MINUTE, max(quoted)), '%H:%M') AS closes
  FROM account_ticks
  GROUP BY ALL
), marked AS (
  SELECT *, opens <> lag(opens) OVER w OR closes <> lag(closes) OVER w
            OR date - lag(date) OVER w > 4 AS changed
  FROM days
  WINDOW w AS (PARTITION BY account, symbol ORDER BY date)
), numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY account, symbol ORDER BY date) AS regime
  FROM marked
)
SELECT account, symbol, min(date) AS first_date, max(date) AS last_date,
       count(*)::INT AS quoted_days, opens, closes
FROM numbered
GROUP BY account, symbol, regime, opens, closes
