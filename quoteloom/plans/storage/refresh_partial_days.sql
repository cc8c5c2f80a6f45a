-- uses: daily_file_rows
WITH served AS (
  SELECT symbol, date, count(*) AS tick_rows, bool_or(known IS NULL) AS has_more
  FROM (SELECT symbol, epoch_ms(time_msc)::DATE AS date, seq FROM ticks)
  LEFT JOIN (SELECT DISTINCT symbol, date, seq, true AS known FROM daily_file_rows)
    USING (symbol, date, seq)
  GROUP BY ALL
)
SELECT symbol, date, if(has_more, 'replaced', 'kept') AS action, rows_before,
       if(has_more, tick_rows, rows_before) AS rows_after
FROM (SELECT symbol, date, count(*) AS rows_before FROM daily_file_rows GROUP BY ALL)
LEFT JOIN served USING (symbol, date)
