-- uses: quoted_pairs
WITH listed AS (
  SELECT pair_id, unnest(tickers) AS symbol, generate_subscripts(tickers, 1) AS place
  FROM (SELECT pair_id, list_concat([symbol_a, symbol_b], extra_symbols) AS tickers
        FROM quoted_pairs)
)
SELECT pair_id, symbol, row_number() OVER (PARTITION BY pair_id ORDER BY min(place))::INT AS leg
FROM listed
WHERE symbol IS NOT NULL
GROUP BY pair_id, symbol
