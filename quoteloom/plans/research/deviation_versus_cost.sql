-- uses: residuals
SELECT pair_id, date, count(*) AS day_rows, count(*) FILTER (abs(e) - cost > 1e-12) AS above_cost,
       avg(10000 * abs(e)) AS mean_deviation_bp, avg(10000 * cost) AS mean_cost_bp
FROM (SELECT *, a_cost + abs(beta) * b_cost AS cost FROM residuals)
GROUP BY pair_id, date
