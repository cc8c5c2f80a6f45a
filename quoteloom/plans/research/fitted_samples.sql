-- uses: lagged_levels
SELECT *, DATE '1970-01-01' AS sample FROM lagged_levels
