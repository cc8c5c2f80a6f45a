-- uses: quoted_pairs
SELECT pair_id, symbol_a, symbol_b,
       unnest(['a', 'b']) AS leg, unnest([symbol_a, symbol_b]) AS symbol
FROM quoted_pairs
