-- uses: table_quality
SELECT *, real_rows / nullif(total_rows, 0) * 100 AS fidelity_pct
FROM (SELECT pair_id, sync, unnest(['a', 'b']) AS leg, unnest([symbol_a, symbol_b]) AS symbol,
             total_rows, unnest([a_real, b_real]) AS real_rows
      FROM table_quality)
