-- uses: lagged_levels
SELECT *, date_trunc('week', date)::DATE AS sample FROM lagged_levels
