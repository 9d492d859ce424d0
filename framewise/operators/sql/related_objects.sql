WITH touching AS (
    SELECT a.detection_id, b.detection_id AS other, b.class_name
    FROM scene_objects a
    JOIN scene_objects b
      ON a.source_type = b.source_type AND a.source_id = b.source_id AND a.frame_number = b.frame_number
     AND a.detection_id <> b.detection_id
     AND a.x_min < a.x_max AND a.y_min < a.y_max AND b.x_min < b.x_max AND b.y_min < b.y_max
     AND a.x_min < b.x_max AND b.x_min < a.x_max AND a.y_min < b.y_max AND b.y_min < a.y_max
)
SELECT s.detection_id,
       coalesce(bool_or(t.class_name = 'backpack'), false) AS has_backpack,
       coalesce(bool_or(t.class_name = 'cell phone'), false) AS has_cellphone,
       CAST(count(DISTINCT t.other) AS INTEGER) AS nearby_objects_count
FROM (SELECT DISTINCT detection_id FROM scene_objects) s
LEFT JOIN touching t ON s.detection_id = t.detection_id
GROUP BY s.detection_id
