-- Frames holding both classes of each pair (DuckDB).
WITH fc AS (
  SELECT DISTINCT source_type, source_id, frame_number, class_name FROM warehouse_objects
  WHERE source_type IS NOT NULL AND source_id IS NOT NULL AND frame_number IS NOT NULL
)
SELECT a.class_name AS class_a, b.class_name AS class_b, count(*) AS frames
FROM fc a JOIN fc b ON a.source_type = b.source_type AND a.source_id = b.source_id
  AND a.frame_number = b.frame_number AND a.class_name < b.class_name
GROUP BY 1, 2
