-- Person detections per video source (DuckDB).
SELECT source_id, count(*) AS total_persons
FROM warehouse_objects WHERE source_type = 'video' AND class_name = 'person'
GROUP BY source_id ORDER BY total_persons DESC
