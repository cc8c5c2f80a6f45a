WITH measured AS (
  SELECT symbol, epoch_ms(time_msc)::DATE AS date,
         max(time_msc) OVER (PARTITION BY symbol ORDER BY seq) - time_msc AS lateness
  FROM (SELECT DISTINCT symbol, seq, time_msc FROM ticks)
)
SELECT symbol, date, count(*) AS tick_count, count(*) FILTER (lateness > 0) AS late,
       count(*) FILTER (lateness > 60000) AS over_minute,
       count(*) FILTER (lateness > 3600000) AS over_hour, max(lateness) AS max_late_ms
FROM measured
GROUP BY symbol, date
