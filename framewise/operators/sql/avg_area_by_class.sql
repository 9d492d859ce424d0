-- Mean box area per class to 2 places (DuckDB).
SELECT class_name, round(avg(area_pixels), 2) AS avg_bbox_area
FROM warehouse_objects GROUP BY class_name ORDER BY avg_bbox_area DESC
