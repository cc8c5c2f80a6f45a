-- uses: quoted_pairs, pair_slots
SELECT p.pair_id, fill_limit, count(slot) AS total_rows,
       count(*) FILTER (a_age = 0) / nullif(total_rows, 0) * 100 AS a_fidelity_pct,
       count(*) FILTER (b_age = 0) / nullif(total_rows, 0) * 100 AS b_fidelity_pct
FROM (SELECT pair_id, unnest([0, 1, 2, 5, 15, 60]) AS fill_limit FROM quoted_pairs) p
LEFT JOIN pair_slots s ON s.pair_id = p.pair_id AND a_age <= fill_limit AND b_age <= fill_limit
GROUP BY p.pair_id, fill_limit
