-- uses: archived_ticks
SELECT *, 5 * quantile_cont(spread, 0.99::DOUBLE) OVER (PARTITION BY symbol) AS threshold
FROM (
  SELECT symbol, datetime_utc AS quoted, bid, ask, ask - bid AS spread
  FROM archived_ticks
  WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask >= bid
  QUALIFY row_number() OVER (PARTITION BY symbol, quoted ORDER BY seq DESC, bid DESC, ask DESC) = 1
)
