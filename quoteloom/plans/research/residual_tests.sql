-- uses: residuals
WITH observations AS (
  SELECT pair_id, sample, beta, observed, e - e1 AS z, e1 AS u, e1 - e2 AS v
  FROM residuals
  QUALIFY max(abs(e)) OVER (PARTITION BY pair_id, sample) > 1e-9
), partialled AS (
  SELECT pair_id, sample, beta,
         z - v * sum(z * v) OVER w / nullif(sum(v * v) OVER w, 0) AS z,
         u - v * sum(u * v) OVER w / nullif(sum(v * v) OVER w, 0) AS u,
         sum(u * u) OVER w AS size
  FROM observations
  WHERE observed
  WINDOW w AS (PARTITION BY pair_id, sample)
)
SELECT pair_id, sample, beta, count(*) AS observations, sum(z * u) / sum(u * u) AS gamma,
       gamma / sqrt((sum(z * z) - gamma * sum(z * u)) / (count(*) - 2) / sum(u * u)) AS t_stat,
       t_stat < -3.34 AS cointegrated
FROM partialled
GROUP BY pair_id, sample, beta
HAVING count(*) >= 30 AND sum(u * u) > 1e-12 * max(size)
