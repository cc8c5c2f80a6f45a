-- uses: filter_valid_quotes
WITH disputed AS (
  SELECT symbol FROM filter_valid_quotes
  GROUP BY symbol, datetime_utc
  HAVING count(DISTINCT (bid, ask)) > 1
)
SELECT symbol, count(*) AS tick_rows, count(*) - count(DISTINCT time_msc) AS duplicates,
       count(*) - count(DISTINCT seq) AS resent_rows,
       (SELECT count(*) FROM disputed WHERE symbol = t.symbol) AS conflicts
FROM ticks t
GROUP BY symbol
