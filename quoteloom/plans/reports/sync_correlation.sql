-- uses: table_quality
SELECT pair_id, sync, total_rows, correlation FROM table_quality
