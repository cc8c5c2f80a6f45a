-- uses: archived_ticks
SELECT * EXCLUDE (date) FROM archived_ticks
WHERE date BETWEEN DATE '2023-11-10' AND DATE '2023-11-27'
