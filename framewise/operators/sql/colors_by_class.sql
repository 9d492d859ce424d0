-- Rows per class and dominant colour (DuckDB).
SELECT class_name, dominant_color_name, count(*) AS total
FROM warehouse_objects GROUP BY class_name, dominant_color_name
ORDER BY class_name, total DESC
