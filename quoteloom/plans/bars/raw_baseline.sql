-- uses: densify_buckets, pair_legs
SELECT pair_id, datetime_utc,
       max(close) FILTER (leg = 'a') AS a_raw, max(close) FILTER (leg = 'b') AS b_raw
FROM pair_legs JOIN densify_buckets USING (symbol)
GROUP BY pair_id, datetime_utc
