-- uses: dedup_ticks
SELECT symbol, count(*) AS unique_ticks, quantile_cont(spread, 0.99::DOUBLE) AS p99_spread,
       5 * p99_spread AS threshold
FROM dedup_ticks
GROUP BY symbol
