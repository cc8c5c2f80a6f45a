-- uses: clean_ticks
WITH scaled AS (
  SELECT *, (bid + ask) / 2 AS mid, epoch_ms(date_trunc('minute', quoted)) // 60000 AS minute,
         min(minute) OVER history AS origin, max(minute) OVER history AS final
  FROM clean_ticks AS t(symbol, quoted)
  WINDOW history AS (PARTITION BY symbol)
)
SELECT symbol,
       epoch_ms((minute - (minute - origin) % ceil((final - origin + 1) / 1000)::BIGINT) * 60000)
         AS datetime_utc,
       arg_min(mid, quoted) AS open, max(mid) AS high, min(mid) AS low,
       arg_max(mid, quoted) AS close, arg_max(bid, quoted) AS bid, arg_max(ask, quoted) AS ask,
       max(spread) AS spread, count(*) AS tick_count
FROM scaled
GROUP BY ALL
