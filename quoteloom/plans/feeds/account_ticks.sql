SELECT 'demo' AS account, symbol, epoch_ms(time_msc) AS quoted FROM ticks
UNION ALL
SELECT 'live', symbol, epoch_ms(time_msc) FROM live_ticks
