-- uses: archive_rows
SELECT symbol, file_name, file_date, count(*) AS tick_rows,
       epoch_ms(min(time_msc)) AS first_tick, epoch_ms(max(time_msc)) AS last_tick,
       if(file_date IS NULL, NULL, count(*) FILTER (epoch_ms(time_msc)::DATE <> file_date))
         AS off_day_rows
FROM archive_rows
GROUP BY symbol, file_name, file_date
