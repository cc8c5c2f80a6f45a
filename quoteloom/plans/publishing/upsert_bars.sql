-- uses: archived_unique_ticks, ohlc_bars
WITH published AS (
  SELECT symbol, date_trunc('minute', quoted) AS datetime_utc,
         arg_min((bid + ask) / 2, quoted) AS open, max((bid + ask) / 2) AS high,
         min((bid + ask) / 2) AS low, arg_max((bid + ask) / 2, quoted) AS close,
         arg_max(bid, quoted) AS bid, arg_max(ask, quoted) AS ask, max(spread) AS spread
  FROM archived_unique_ticks
  WHERE spread < threshold
  GROUP BY ALL
), arrived AS (
  SELECT * EXCLUDE (tick_count) FROM ohlc_bars
)
SELECT arrived.*, CASE WHEN published.close IS NULL THEN 'inserted'
                       WHEN published = arrived THEN 'unchanged' ELSE 'updated' END AS action
FROM arrived LEFT JOIN published USING (symbol, datetime_utc)
UNION ALL
SELECT *, 'retained' FROM published ANTI JOIN arrived USING (symbol, datetime_utc)
