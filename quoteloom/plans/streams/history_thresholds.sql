-- uses: archived_unique_ticks
SELECT symbol, coalesce(threshold, 'infinity') AS threshold
FROM (SELECT DISTINCT symbol FROM ticks)
LEFT JOIN (SELECT DISTINCT symbol, threshold FROM archived_unique_ticks) USING (symbol)
