-- uses: forward_fill
WITH counted AS (
  SELECT *, count(*) FILTER (state = 'real') OVER (PARTITION BY symbol ORDER BY datetime_utc) AS gap
  FROM forward_fill
)
SELECT symbol, min(datetime_utc) AS first_slot, max(datetime_utc) AS last_slot, count(*) AS slots,
       (count(*) FILTER (state = 'filled'))::INT AS filled_slots
FROM counted
WHERE state <> 'real'
GROUP BY symbol, gap
