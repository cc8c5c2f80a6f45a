-- uses: dedup_ticks
SELECT symbol,
       5 * coalesce(quantile_cont(spread, 0.99::DOUBLE) FILTER (datetime_utc < DATE '2023-11-22'),
                    quantile_cont(spread, 0.99::DOUBLE)) AS threshold
FROM dedup_ticks
GROUP BY symbol
