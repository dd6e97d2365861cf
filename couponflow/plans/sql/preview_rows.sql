-- preview_rows: the expected result as a DuckDB statement over the landed tables (registered as views).
SELECT * FROM offline_log ORDER BY row_id LIMIT 5
