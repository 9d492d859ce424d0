-- Stored rows whose id differs from the recomputed one (DuckDB).
WITH rows AS (
  SELECT 'final' AS "table", * FROM warehouse_objects
  UNION ALL SELECT 'staging' AS "table", * FROM stage_rows
), e AS (
  SELECT "table", detection_id,
    CASE WHEN source_id IS NULL OR frame_number IS NULL OR local_object_id IS NULL OR class_id IS NULL THEN NULL
      ELSE substr(sha256(regexp_replace(source_id, '^.*/', '') || '|' || CAST(frame_number AS VARCHAR) || '|'
        || CAST(local_object_id AS VARCHAR) || '|' || CAST(class_id AS VARCHAR)), 1, 32) END AS expected_id
  FROM rows
)
SELECT "table", detection_id, expected_id FROM e WHERE expected_id IS NULL OR expected_id <> detection_id
