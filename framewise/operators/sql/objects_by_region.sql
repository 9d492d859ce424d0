-- Rows per class and grid region with their share of the class (DuckDB).
SELECT class_name, position_region, count(*) AS total,
  count(*) / sum(count(*)) OVER (PARTITION BY class_name) AS share
FROM warehouse_objects GROUP BY class_name, position_region
