-- uses: account_ticks
WITH days AS (
  SELECT account, symbol, quoted::DATE AS date, min(quoted) AS earliest, max(quoted) AS latest
  FROM account_ticks
  GROUP BY ALL
), gaps AS (
  SELECT *,
         coalesce(lead(date) OVER (PARTITION BY account, symbol ORDER BY date) - date - 1, 0) AS gap
  FROM days
)
SELECT account, symbol, min(earliest) AS first_tick, max(latest) AS last_tick,
       (max(date) - min(date) + 1)::INT AS span_days, count(*)::INT AS quoted_days,
       max(gap)::INT AS longest_gap_days,
       first(date + 1 ORDER BY gap DESC, date) FILTER (gap > 0) AS gap_start
FROM gaps
GROUP BY account, symbol
