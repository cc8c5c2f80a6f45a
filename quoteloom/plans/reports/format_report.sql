-- uses: table_quality
SELECT pair_id, format('{:,}', t.total_rows) AS strict_rows,
       format('{:,}', s.total_rows) AS session_rows,
       format('{:,}', t.total_rows - s.total_rows) AS row_diff,
       printf('%.2f%%', s.a_real / nullif(s.total_rows, 0) * 100) AS a_fidelity,
       printf('%.2f%%', s.b_real / nullif(s.total_rows, 0) * 100) AS b_fidelity,
       printf('%.6f', s.correlation) AS correlation
FROM table_quality t JOIN table_quality s USING (pair_id)
WHERE t.sync = 'strict' AND s.sync = 'session'
