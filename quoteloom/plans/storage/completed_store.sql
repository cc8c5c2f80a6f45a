-- uses: daily_file_rows, ingest_daily
SELECT symbol, date, 'stored' AS origin, seq, time_msc, bid, ask FROM daily_file_rows
UNION ALL
SELECT symbol, date, 'added', seq, time_msc, bid, ask
FROM ingest_daily ANTI JOIN daily_file_rows USING (symbol, date)
