-- uses: clean_ticks
SELECT symbol, date_trunc('second', quoted) AS datetime_utc,
       arg_min((bid + ask) / 2, quoted) AS open, max((bid + ask) / 2) AS high,
       min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, quoted) AS close,
       arg_max(bid, quoted) AS bid, arg_max(ask, quoted) AS ask, max(spread) AS spread
FROM clean_ticks AS t(symbol, quoted)
GROUP BY ALL
