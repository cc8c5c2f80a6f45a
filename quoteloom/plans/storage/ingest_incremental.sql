-- uses: completed_store
SELECT symbol, date, origin, count(*) AS tick_rows,
       min(time_msc) AS first_msc, max(time_msc) AS last_msc
FROM completed_store
GROUP BY ALL
