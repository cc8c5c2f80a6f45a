SELECT symbol, epoch_ms(time_msc)::DATE AS date, count(DISTINCT seq) AS tick_rows,
       min(time_msc) AS first_msc, max(time_msc) AS last_msc
FROM ticks
GROUP BY ALL
