-- uses: filter_valid_quotes
SELECT symbol, period, count(*) AS tick_rows,
       count(DISTINCT date_trunc('second', datetime_utc)) AS quoted_seconds,
       count(DISTINCT date_trunc('minute', datetime_utc)) AS quoted_minutes
FROM (SELECT *, unnest([strftime(datetime_utc, '%Y-%m'), 'all']) AS period FROM filter_valid_quotes)
GROUP BY symbol, period
