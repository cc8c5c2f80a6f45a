-- uses: clean_ticks
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime_utc)
            - row_number() OVER (PARTITION BY symbol, bid, ask ORDER BY datetime_utc) AS run
  FROM clean_ticks
)
SELECT symbol, min(datetime_utc) AS run_start, max(datetime_utc) AS run_end,
       count(*) AS tick_count, bid, ask
FROM numbered
GROUP BY symbol, bid, ask, run
HAVING tick_count >= 3 AND run_end - run_start >= INTERVAL 10 MINUTE
