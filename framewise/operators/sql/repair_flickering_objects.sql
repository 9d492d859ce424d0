WITH input AS (
    SELECT detection_id, source_id, frame_number, class_name, x_min, y_min, x_max, y_max
    FROM scene_objects
    WHERE source_type = 'video' AND source_id IS NOT NULL AND frame_number IS NOT NULL AND class_name IS NOT NULL
      AND x_min IS NOT NULL AND y_min IS NOT NULL AND x_max IS NOT NULL AND y_max IS NOT NULL
),
boxes AS MATERIALIZED (
    SELECT row_number() OVER () AS box, b.*, dense_rank() OVER (PARTITION BY source_id ORDER BY frame_number) AS step
    FROM (SELECT DISTINCT source_id, frame_number, class_name, x_min, y_min, x_max, y_max FROM input) b
),
areas AS (
    SELECT a.source_id, a.step, b.step - a.step AS apart, a.box AS a, b.box AS b,
           a.class_name AS a_class, b.class_name AS b_class,
           greatest(0, least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min))
             * greatest(0, least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min)) AS shared,
           greatest(0, a.x_max - a.x_min) * greatest(0, a.y_max - a.y_min)
             + greatest(0, b.x_max - b.x_min) * greatest(0, b.y_max - b.y_min) AS both_areas
    FROM boxes a JOIN boxes b ON a.source_id = b.source_id AND b.step IN (a.step + 1, a.step + 2)
),
near_boxes AS (
    SELECT *, shared / (both_areas - shared) AS iou FROM areas WHERE both_areas > shared AND 2 * shared >= both_areas - shared
),
pairs AS (
    SELECT * FROM (
        SELECT *, max(iou) OVER (PARTITION BY a) AS a_most, max(iou) OVER (PARTITION BY b) AS b_most
        FROM near_boxes WHERE apart = 2 AND a_class = b_class)
    WHERE iou = a_most AND iou = b_most
),
same AS (SELECT a, b FROM near_boxes WHERE apart = 1 AND a_class = b_class),
broken AS (
    SELECT * FROM pairs WHERE a NOT IN (SELECT a FROM same) AND b NOT IN (SELECT b FROM same)
),
misread AS (
    SELECT p.a, p.b, p.a_class AS right_class, f.b AS box
    FROM broken p
    JOIN near_boxes f ON f.a = p.a AND f.apart = 1
    JOIN near_boxes n ON n.a = f.b AND n.b = p.b AND n.apart = 1
    WHERE f.b NOT IN (SELECT a FROM same) AND f.b NOT IN (SELECT b FROM same)
),
frames AS (SELECT DISTINCT source_id, step, frame_number FROM boxes)
SELECT i.detection_id, i.source_id, i.frame_number, coalesce(m.right_class, i.class_name) AS class_name,
       CAST(i.x_min AS DOUBLE) AS x_min, CAST(i.y_min AS DOUBLE) AS y_min,
       CAST(i.x_max AS DOUBLE) AS x_max, CAST(i.y_max AS DOUBLE) AS y_max,
       CASE WHEN m.right_class IS NULL THEN 'none' ELSE 'class' END AS repair
FROM input i
JOIN boxes USING (source_id, frame_number, class_name, x_min, y_min, x_max, y_max)
LEFT JOIN (SELECT box, min(right_class) AS right_class FROM misread GROUP BY box) m ON m.box = boxes.box
UNION ALL
SELECT DISTINCT NULL, a.source_id, f.frame_number, a.class_name,
       (a.x_min * (b.frame_number - f.frame_number) + b.x_min * (f.frame_number - a.frame_number)) / (b.frame_number - a.frame_number),
       (a.y_min * (b.frame_number - f.frame_number) + b.y_min * (f.frame_number - a.frame_number)) / (b.frame_number - a.frame_number),
       (a.x_max * (b.frame_number - f.frame_number) + b.x_max * (f.frame_number - a.frame_number)) / (b.frame_number - a.frame_number),
       (a.y_max * (b.frame_number - f.frame_number) + b.y_max * (f.frame_number - a.frame_number)) / (b.frame_number - a.frame_number),
       'missed'
FROM broken p
JOIN boxes a ON a.box = p.a
JOIN boxes b ON b.box = p.b
JOIN frames f ON f.source_id = a.source_id AND f.step = a.step + 1
WHERE NOT EXISTS (SELECT 1 FROM misread m WHERE m.a = p.a AND m.b = p.b)
