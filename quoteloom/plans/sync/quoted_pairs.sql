-- uses: clean_ticks
SELECT * FROM symbol_pairs
WHERE symbol_a <> symbol_b
  AND symbol_a IN (SELECT symbol FROM clean_ticks) AND symbol_b IN (SELECT symbol FROM clean_ticks)
