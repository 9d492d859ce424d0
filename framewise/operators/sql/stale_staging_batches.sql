SELECT source_type, source_id, batch_window_start, batch_window_end,
       count(DISTINCT detection_id) AS staged_ids,
       count(DISTINCT detection_id) FILTER (detection_id NOT IN (SELECT detection_id FROM warehouse_objects)) AS missing_ids,
       max(ingestion_date) AS last_staged
FROM stage_rows
GROUP BY source_type, source_id, batch_window_start, batch_window_end
HAVING missing_ids > 0
