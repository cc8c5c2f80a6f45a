-- uses: ohlc_bars
WITH live_unique AS (
  SELECT * FROM live_ticks
  WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask >= bid
  QUALIFY row_number() OVER (PARTITION BY symbol, time_msc ORDER BY seq DESC) = 1
), live_clean AS (
  SELECT * FROM live_unique
  QUALIFY ask - bid < 5 * quantile_cont(ask - bid, 0.99::DOUBLE) OVER (PARTITION BY symbol)
), live AS (
  SELECT i.symbol, date_trunc('minute', epoch_ms(time_msc)) AS datetime_utc,
         arg_max((bid + ask) / 2, time_msc) AS close, max(ask - bid) AS spread
  FROM live_clean t JOIN instruments i ON i.live_symbol = t.symbol
  GROUP BY ALL
), demo AS (
  SELECT * FROM ohlc_bars
  WHERE symbol IN (SELECT symbol FROM instruments WHERE live_symbol IS NOT NULL)
)
SELECT symbol, datetime_utc::DATE AS date,
       count(*) FILTER (live.close IS NULL) AS demo_only,
       count(*) FILTER (demo.close IS NULL) AS live_only,
       count(live.close + demo.close) AS shared_minutes,
       avg(10000 * abs(live.close - demo.close) / demo.close) AS mean_gap_bp,
       max(10000 * abs(live.close - demo.close) / demo.close) AS max_gap_bp,
       avg(demo.spread) FILTER (live.close IS NOT NULL) AS demo_spread,
       avg(live.spread) FILTER (demo.close IS NOT NULL) AS live_spread
FROM demo FULL JOIN live USING (symbol, datetime_utc)
GROUP BY ALL
