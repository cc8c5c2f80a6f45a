-- uses: dedup_ticks, spread_threshold
SELECT symbol, datetime_utc, bid, ask, spread
FROM dedup_ticks JOIN spread_threshold USING (symbol)
WHERE spread < threshold
