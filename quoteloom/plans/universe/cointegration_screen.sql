-- uses: clean_ticks
WITH levels AS (
  SELECT symbol, time_bucket(INTERVAL 30 MINUTE, datetime_utc) AS bucket,
         ln(arg_max((bid + ask) / 2, datetime_utc)) AS value
  FROM clean_ticks
  GROUP BY ALL
), shared AS (
  SELECT s.symbol, p.symbol AS partner, bucket,
         s.value - min(s.value) OVER both_symbols AS y,
         p.value - min(p.value) OVER both_symbols AS x
  FROM levels s JOIN levels p USING (bucket)
  WHERE s.symbol <> p.symbol
  WINDOW both_symbols AS (PARTITION BY s.symbol, p.symbol)
), fits AS (
  SELECT symbol, partner, count(*) AS shared_buckets,
         avg(y) AS mean_y, avg(x) AS mean_x, regr_slope(y, x) AS beta
  FROM shared
  GROUP BY symbol, partner
  HAVING count(*) >= 50 AND min(y) < max(y) AND min(x) < max(x)
), changes AS (
  SELECT *, y - mean_y - beta * (x - mean_x) AS e,
         lag(e) OVER (PARTITION BY symbol, partner ORDER BY bucket) AS e1, e - e1 AS de
  FROM shared JOIN fits USING (symbol, partner)
), tests AS (
  SELECT symbol, partner, shared_buckets, beta, sum(de * e1) / sum(e1 * e1) AS gamma,
         gamma / sqrt((sum(de * de) - gamma * sum(de * e1)) / (count(de) - 1) / sum(e1 * e1))
           AS t_stat
  FROM changes
  GROUP BY symbol, partner, shared_buckets, beta
  HAVING max(abs(e)) > 1e-9
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(t_stat, 9), partner)::INT AS position,
       partner, shared_buckets, beta, t_stat
FROM tests
QUALIFY position <= 3
