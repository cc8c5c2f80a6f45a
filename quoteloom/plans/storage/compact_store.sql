-- uses: latest_versions
SELECT symbol, date_trunc('month', epoch_ms(time_msc))::DATE AS month, count(*) AS tick_rows,
       count(DISTINCT date) AS source_files, min(time_msc) AS first_msc, max(time_msc) AS last_msc
FROM latest_versions
GROUP BY ALL
