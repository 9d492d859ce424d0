-- One row per distinct recorded id (DuckDB).
SELECT DISTINCT detection_id FROM loaded_ids WHERE detection_id IS NOT NULL
