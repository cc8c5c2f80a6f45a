-- uses: densify_buckets
SELECT datetime_utc,
       max(COLUMNS(* EXCLUDE (symbol, datetime_utc))) FILTER (symbol = 'ETF.US') AS "etf_us_\0",
       max(COLUMNS(* EXCLUDE (symbol, datetime_utc))) FILTER (symbol = 'IDX500') AS "idx500_\0",
       max(COLUMNS(* EXCLUDE (symbol, datetime_utc))) FILTER (symbol = 'FUT_X') AS "fut_x_\0"
FROM densify_buckets
WHERE symbol IN ('ETF.US', 'IDX500', 'FUT_X')
GROUP BY datetime_utc
