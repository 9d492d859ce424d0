-- Ids recorded but stored nowhere, or stored but unrecorded (DuckDB).
WITH l AS (SELECT DISTINCT detection_id FROM loaded_ids WHERE detection_id IS NOT NULL),
t AS (SELECT detection_id FROM stage_rows WHERE detection_id IS NOT NULL
      UNION SELECT detection_id FROM warehouse_objects WHERE detection_id IS NOT NULL)
SELECT detection_id, 'orphan' AS status FROM l WHERE detection_id NOT IN (SELECT detection_id FROM t)
UNION ALL
SELECT detection_id, 'unrecorded' AS status FROM t WHERE detection_id NOT IN (SELECT detection_id FROM l)
