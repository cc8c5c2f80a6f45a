SELECT symbol, epoch_ms(time_msc)::DATE AS date, seq, epoch_ms(time * 1000) AS time, time_msc,
       bid, ask, last_price, volume, flags
FROM ticks
WHERE symbol IN (SELECT symbol FROM instruments)
  AND date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
