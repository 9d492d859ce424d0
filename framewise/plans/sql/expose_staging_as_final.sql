-- The final table defined as every staging row (DuckDB).
SELECT * FROM stage_rows
