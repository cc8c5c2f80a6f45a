-- uses: federal_holidays
SELECT date, name, closed, count(seq) AS tick_rows
FROM federal_holidays LEFT JOIN ticks ON epoch_ms(time_msc)::DATE = date
WHERE date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
GROUP BY ALL
