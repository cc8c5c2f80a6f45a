WITH days AS (
  SELECT DISTINCT symbol, epoch_ms(time_msc)::DATE AS date FROM ticks
), checked AS (
  SELECT pair_id,
         (SELECT count(*) FROM days a JOIN days b USING (date)
          WHERE a.symbol = symbol_a AND b.symbol = symbol_b)::INT AS overlap,
         CASE WHEN symbol_a IS NULL OR symbol_b IS NULL THEN 'missing_leg'
              WHEN symbol_a = symbol_b THEN 'same_leg'
              WHEN symbol_a NOT IN (SELECT symbol FROM instruments)
                OR symbol_b NOT IN (SELECT symbol FROM instruments) THEN 'unlisted'
              WHEN symbol_a NOT IN (SELECT symbol FROM days)
                OR symbol_b NOT IN (SELECT symbol FROM days) THEN 'no_ticks' END AS fault
  FROM symbol_pairs
)
SELECT pair_id, coalesce(fault, if(overlap = 0, 'no_overlap', 'ok')) AS status,
       if(fault IS NULL, overlap, NULL) AS shared_days
FROM checked
