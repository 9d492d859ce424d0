-- Ids arriving more than once in the raw feed (DuckDB).
SELECT detection_id, count(*) AS copies,
  count(DISTINCT (source_type, source_id, frame_number, local_object_id, class_id, class_name, confidence,
    x_min, y_min, x_max, y_max, width, height, area_pixels, frame_width, frame_height, bbox_area_ratio,
    center_x, center_y, center_x_norm, center_y_norm, position_region, dominant_color_name, dom_r, dom_g, dom_b,
    timestamp_sec, fps, ingestion_date, has_backpack, has_cellphone, nearby_objects_count)) AS versions,
  min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM detection_feed WHERE detection_id IS NOT NULL GROUP BY detection_id HAVING count(*) >= 2
