-- Boxes and frames kept per class at each threshold (DuckDB).
WITH t(threshold) AS (VALUES (0.25), (0.35), (0.5), (0.75), (0.9))
SELECT CAST(t.threshold AS DOUBLE) AS threshold, b.class_name, count(*) AS boxes,
  count(DISTINCT (b.source_path, b.frame_number)) AS frames
FROM raw_boxes b JOIN t ON b.confidence >= t.threshold GROUP BY 1, 2
