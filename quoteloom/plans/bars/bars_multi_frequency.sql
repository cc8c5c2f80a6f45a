-- uses: clean_ticks
WITH repeated AS (
  SELECT *, unnest([1, 60, 300, 3600, 86400]) AS freq_seconds
  FROM clean_ticks AS t(symbol, quoted)
)
SELECT freq_seconds, symbol, time_bucket(to_seconds(freq_seconds), quoted) AS datetime_utc,
       arg_min((bid + ask) / 2, quoted) AS open, max((bid + ask) / 2) AS high,
       min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, quoted) AS close,
       arg_max(bid, quoted) AS bid, arg_max(ask, quoted) AS ask, max(spread) AS spread,
       count(*) AS tick_count
FROM repeated
GROUP BY ALL
