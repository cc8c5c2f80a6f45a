-- uses: clean_ticks
WITH anchored AS (
  SELECT *, min(quoted::DATE::TIMESTAMP) OVER (PARTITION BY symbol) AS origin
  FROM clean_ticks AS t(symbol, quoted)
)
SELECT symbol, time_bucket(INTERVAL 7 MINUTE, quoted, origin) AS datetime_utc,
       arg_min((bid + ask) / 2, quoted) AS open, max((bid + ask) / 2) AS high,
       min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, quoted) AS close,
       arg_max(bid, quoted) AS bid, arg_max(ask, quoted) AS ask, max(spread) AS spread
FROM anchored
GROUP BY ALL
