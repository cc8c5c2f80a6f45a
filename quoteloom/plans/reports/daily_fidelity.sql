-- uses: pair_slots
SELECT pair_id, date, count(*) FILTER (a_age <= 5 AND b_age <= 5) AS kept_rows,
       count(*) FILTER (a_age = 0 AND b_age <= 5) AS a_real,
       count(*) FILTER (a_age <= 5 AND b_age = 0) AS b_real,
       count(*) FILTER (a_age = 0 AND b_age = 0) AS both_real,
       kept_rows / 389 * 100 AS coverage_pct
FROM pair_slots
GROUP BY pair_id, date
