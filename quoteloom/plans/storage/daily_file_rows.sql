-- uses: archive_rows
SELECT symbol, file_date AS date, seq, time_msc, bid, ask, last_price, volume, flags
FROM archive_rows
WHERE file_date IS NOT NULL
