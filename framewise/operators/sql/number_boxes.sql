-- Boxes numbered per frame by descending confidence (DuckDB).
SELECT source_type, source_path, frame_number, fps, frame_width, frame_height,
  CAST(row_number() OVER (PARTITION BY source_type, source_path, frame_number
    ORDER BY confidence DESC, x1, y1, x2, y2, class_id) - 1 AS INTEGER) AS local_object_id,
  class_id, class_name, confidence, x1, y1, x2, y2
FROM raw_boxes
