-- Every two overlapping returns of a day are joined, which only small tables allow.
-- uses: quoted_pairs, clean_ticks
WITH returns AS (
  SELECT symbol, datetime_utc::DATE AS date, lag(datetime_utc) OVER w AS since,
         datetime_utc AS until, ln((bid + ask) / lag(bid + ask) OVER w) AS value
  FROM clean_ticks
  WINDOW w AS (PARTITION BY symbol, datetime_utc::DATE ORDER BY datetime_utc)
  QUALIFY since IS NOT NULL
), days AS (
  SELECT symbol, date, count(*) AS n, sum(value * value) AS squares FROM returns GROUP BY ALL
), overlapping AS (
  SELECT pair_id, a.date, sum(a.value * b.value) AS products
  FROM quoted_pairs
  JOIN returns a ON a.symbol = symbol_a
  JOIN returns b
    ON b.symbol = symbol_b AND b.date = a.date AND a.since < b.until AND b.since < a.until
  GROUP BY ALL
)
SELECT p.pair_id, a.date, a.n AS a_returns, b.n AS b_returns,
       coalesce(products, 0) / nullif(sqrt(a.squares * b.squares), 0) AS correlation
FROM quoted_pairs p
JOIN days a ON a.symbol = symbol_a
JOIN days b ON b.symbol = symbol_b AND b.date = a.date
LEFT JOIN overlapping o ON o.pair_id = p.pair_id AND o.date = a.date
