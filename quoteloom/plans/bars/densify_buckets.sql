-- uses: ohlc_bars
WITH minutes AS (
  SELECT symbol,
         unnest(generate_series(min(t.datetime_utc), max(t.datetime_utc), INTERVAL 1 MINUTE))
           AS datetime_utc
  FROM ohlc_bars t
  GROUP BY symbol
)
SELECT * EXCLUDE (tick_count) FROM minutes LEFT JOIN ohlc_bars USING (symbol, datetime_utc)
