SELECT symbol, epoch_ms(previous) AS gap_start, epoch_ms(time_msc) AS gap_end,
       time_msc - previous AS gap_ms
FROM (SELECT *, lag(time_msc) OVER (PARTITION BY symbol ORDER BY time_msc) AS previous FROM ticks)
WHERE time_msc - previous > 300000
