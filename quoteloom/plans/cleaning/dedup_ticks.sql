-- uses: filter_valid_quotes
SELECT symbol, datetime_utc, seq, bid, ask, ask - bid AS spread
FROM filter_valid_quotes
QUALIFY row_number()
  OVER (PARTITION BY symbol, datetime_utc ORDER BY seq DESC, bid DESC, ask DESC) = 1
