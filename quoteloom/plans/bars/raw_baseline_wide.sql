-- uses: second_bars
WITH seconds AS (
  SELECT symbol,
         unnest(generate_series(min(t.datetime_utc), max(t.datetime_utc), INTERVAL 1 SECOND))
           AS datetime_utc
  FROM second_bars t
  WHERE symbol IN ('ETF.US', 'IDX500', 'FUT_X')
  GROUP BY symbol
)
SELECT datetime_utc,
       max(close) FILTER (symbol = 'ETF.US') AS etf_us_raw,
       max(close) FILTER (symbol = 'IDX500') AS idx500_raw,
       max(close) FILTER (symbol = 'FUT_X') AS fut_x_raw
FROM seconds LEFT JOIN second_bars USING (symbol, datetime_utc)
GROUP BY datetime_utc
