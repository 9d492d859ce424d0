-- First and last offset of each class per video (DuckDB).
SELECT source_id, class_name, min(timestamp_sec) AS first_seen, max(timestamp_sec) AS last_seen,
  count(*) AS detections
FROM warehouse_objects WHERE source_type = 'video' GROUP BY 1, 2
