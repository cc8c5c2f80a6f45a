-- uses: filter_valid_quotes
SELECT symbol, datetime_utc, seq, bid, ask, (bid + ask) / 2 AS mid, ask - bid AS spread
FROM filter_valid_quotes
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY datetime_utc DESC, seq DESC) = 1
