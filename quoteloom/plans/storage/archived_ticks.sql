-- uses: daily_file_rows
SELECT epoch_ms(time_msc) AS datetime_utc, bid, ask, symbol, seq, date FROM daily_file_rows
