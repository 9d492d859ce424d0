-- Label text and anchor per stored box (DuckDB).
SELECT detection_id,
  CASE WHEN class_name IS NULL OR confidence IS NULL THEN NULL
       ELSE class_name || ' ' || printf('%.2f', confidence) END AS label,
  CASE WHEN x_min IS NULL OR y_min IS NULL THEN NULL ELSE x_min END AS label_x,
  CASE WHEN x_min IS NULL OR y_min IS NULL THEN NULL ELSE greatest(20, y_min - 8) END AS label_y
FROM warehouse_objects
