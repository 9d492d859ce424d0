-- Video detections per source and window (DuckDB).
SELECT source_id, batch_window_start, batch_window_end, count(*) AS total_objects
FROM warehouse_objects WHERE source_type = 'video'
GROUP BY source_id, batch_window_start, batch_window_end
ORDER BY source_id, batch_window_start
