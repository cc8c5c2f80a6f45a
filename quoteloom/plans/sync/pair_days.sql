-- uses: pair_legs, spanned_days
SELECT DISTINCT pair_id, symbol_a, symbol_b, date, trading
FROM pair_legs JOIN spanned_days USING (symbol)
