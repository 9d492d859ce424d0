WITH seen AS (
    SELECT source_id, class_name, detection_id, timestamp_sec AS t,
           CASE WHEN timestamp_sec - lag(timestamp_sec) OVER (
               PARTITION BY source_id, class_name ORDER BY timestamp_sec) <= 10 THEN 0 ELSE 1 END AS opens
    FROM scene_objects
    WHERE source_type = 'video' AND isfinite(timestamp_sec)
), numbered AS (
    SELECT *, sum(opens) OVER (
        PARTITION BY source_id, class_name ORDER BY t RANGE UNBOUNDED PRECEDING) AS session
    FROM seen
)
SELECT source_id, class_name, min(t) AS session_start, max(t) AS session_end,
       count(DISTINCT detection_id) AS objects
FROM numbered
GROUP BY source_id, class_name, session
