SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time_msc, seq) AS position, seq,
       epoch_ms(time_msc) AS datetime_utc, bid, ask
FROM (SELECT DISTINCT symbol, seq, time_msc, bid, ask FROM ticks)
