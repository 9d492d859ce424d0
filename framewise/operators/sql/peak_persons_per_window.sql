-- Most distinct persons in one frame per video source and window (DuckDB).
WITH f AS (
  SELECT source_id, batch_window_start, frame_number, count(DISTINCT detection_id) AS persons
  FROM warehouse_objects
  WHERE source_type = 'video' AND class_name = 'person' AND frame_number IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT source_id, batch_window_start, max(persons) AS peak_persons, count(*) AS frames
FROM f GROUP BY 1, 2
