-- uses: residual_tests
-- replaces: fitted_samples with weekly_samples
SELECT pair_id, sample AS week_start, observations, beta, t_stat, cointegrated FROM residual_tests
