-- uses: residuals
SELECT pair_id, count(*) AS observations, alpha, beta, regr_r2(y, x) AS r_squared,
       sqrt(sum(e * e) / (count(*) - 2)) AS residual_sd
FROM residuals
GROUP BY pair_id, alpha, beta
