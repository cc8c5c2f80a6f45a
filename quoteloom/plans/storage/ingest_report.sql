-- uses: daily_file_rows
WITH usable AS (
  SELECT symbol, try_cast(start_date AS DATE) AS first_date, try_cast(end_date AS DATE) AS last_date
  FROM download_requests
  WHERE symbol IN (SELECT symbol FROM instruments)
    AND strftime(first_date, '%Y-%m-%d') = start_date AND strftime(last_date, '%Y-%m-%d') = end_date
), requested AS (
  SELECT DISTINCT symbol,
         unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date
  FROM usable
), served AS (
  SELECT symbol, epoch_ms(time_msc)::DATE AS date, count(*) AS tick_rows FROM ticks GROUP BY ALL
)
SELECT symbol, date,
       CASE WHEN is_stored THEN 'skipped'
            WHEN tick_rows > 0 THEN 'saved' ELSE 'empty' END AS status,
       if(status = 'saved', tick_rows, 0) AS saved_rows
FROM requested
LEFT JOIN (SELECT DISTINCT symbol, date, true AS is_stored FROM daily_file_rows)
  USING (symbol, date)
LEFT JOIN served USING (symbol, date)
