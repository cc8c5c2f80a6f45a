-- uses: completed_store
SELECT epoch_ms(time_msc) AS datetime_utc, bid, ask, symbol, seq
FROM completed_store
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
