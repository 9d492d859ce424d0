-- Detections per class, largest first (DuckDB).
SELECT class_name, count(*) AS total_objects
FROM warehouse_objects GROUP BY class_name ORDER BY total_objects DESC
