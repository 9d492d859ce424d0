-- Frames read, sampled and confident boxes per source (DuckDB).
WITH f AS (
  SELECT source_type, source_path, count(*) AS frames_read,
    count(*) FILTER (WHERE frame_number % 5 = 0) AS sampled_frames
  FROM video_frames GROUP BY 1, 2
), b AS (
  SELECT source_type, source_path, count(*) AS detections FROM raw_boxes WHERE confidence >= 0.35 GROUP BY 1, 2
)
SELECT f.source_type, f.source_path, frames_read, sampled_frames, coalesce(detections, 0) AS detections
FROM f LEFT JOIN b ON f.source_type = b.source_type AND f.source_path = b.source_path
