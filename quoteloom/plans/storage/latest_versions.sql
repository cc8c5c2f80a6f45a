-- uses: daily_file_rows
SELECT * FROM daily_file_rows
QUALIFY row_number() OVER (PARTITION BY symbol, seq ORDER BY date DESC) = 1
