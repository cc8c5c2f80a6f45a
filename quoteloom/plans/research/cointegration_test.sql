-- uses: residual_tests
SELECT pair_id, observations, gamma, t_stat, cointegrated,
       CASE WHEN gamma > -1 AND gamma < 0 THEN -ln(2) / ln(1 + gamma) END AS half_life_minutes
FROM residual_tests
