SELECT 0 AS pair_id, 'ETF.US' AS symbol_a, 'IDX500' AS symbol_b
