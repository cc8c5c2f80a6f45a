SELECT epoch_ms(time_msc) AS datetime_utc, bid, ask, symbol, seq FROM ticks
