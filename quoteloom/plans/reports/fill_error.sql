-- uses: reindex_to_grid
WITH bars AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime_utc) AS slot
  FROM reindex_to_grid
  QUALIFY close IS NOT NULL
), held_out AS (
  SELECT *, unnest(range(1, 6))::INT AS age FROM bars
)
SELECT h.symbol, age, s.datetime_utc::DATE < h.datetime_utc::DATE AS overnight,
       count(*) AS comparisons,
       avg(10000 * abs(s.close - h.close) / h.close) AS mean_error_bp,
       max(10000 * abs(s.close - h.close) / h.close) AS max_error_bp,
       count(*) FILTER (abs(s.close - h.close) > h.spread) AS beyond_spread
FROM held_out h JOIN bars s ON s.symbol = h.symbol AND s.slot = h.slot - age
GROUP BY ALL
