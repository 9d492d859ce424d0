-- Rows agreeing with the values their derived columns come from (DuckDB).
WITH c AS (
  SELECT *,
    CASE WHEN CAST(frame_width AS BIGINT) * frame_height > 0
         THEN area_pixels / (CAST(frame_width AS BIGINT) * frame_height) ELSE 0.0 END AS want_ratio,
    CASE WHEN source_type = 'image' THEN 0.0 ELSE floor(timestamp_sec / 10.0) * 10.0 END AS want_start,
    CASE WHEN center_y_norm < 1e0/3 THEN 'top' WHEN center_y_norm < 2e0/3 THEN 'middle' ELSE 'bottom' END || '-' ||
    CASE WHEN center_x_norm < 1e0/3 THEN 'left' WHEN center_x_norm < 2e0/3 THEN 'center' ELSE 'right' END AS want_region
  FROM warehouse_objects
), named AS (
  SELECT c.*, (
    SELECT p.name FROM (VALUES ('black', 0, 0, 0, 0), ('white', 255, 255, 255, 1), ('gray', 128, 128, 128, 2),
      ('red', 255, 0, 0, 3), ('green', 0, 255, 0, 4), ('blue', 0, 0, 255, 5), ('yellow', 255, 255, 0, 6),
      ('orange', 255, 165, 0, 7), ('purple', 128, 0, 128, 8), ('brown', 150, 75, 0, 9)) p(name, r, g, b, i)
    ORDER BY (c.dom_r - p.r) * (c.dom_r - p.r) + (c.dom_g - p.g) * (c.dom_g - p.g) + (c.dom_b - p.b) * (c.dom_b - p.b), p.i
    LIMIT 1) AS want_color
  FROM c
), checks AS (
  SELECT 'width' AS "check", width IS NULL OR x_min IS NULL OR x_max IS NULL AS has_null,
         width = greatest(0, x_max - x_min) AS ok FROM named
  UNION ALL SELECT 'height', height IS NULL OR y_min IS NULL OR y_max IS NULL, height = greatest(0, y_max - y_min) FROM named
  UNION ALL SELECT 'area', area_pixels IS NULL OR width IS NULL OR height IS NULL,
         CAST(area_pixels AS BIGINT) = CAST(width AS BIGINT) * height FROM named
  UNION ALL SELECT 'ratio', bbox_area_ratio IS NULL OR area_pixels IS NULL OR frame_width IS NULL OR frame_height IS NULL,
         abs(bbox_area_ratio - want_ratio) <= 1e-8 FROM named
  UNION ALL SELECT 'center', center_x IS NULL OR center_y IS NULL OR x_min IS NULL OR y_min IS NULL OR width IS NULL OR height IS NULL,
         abs(center_x - (x_min + width / 2.0)) <= 1e-4 AND abs(center_y - (y_min + height / 2.0)) <= 1e-4 FROM named
  UNION ALL SELECT 'region', position_region IS NULL OR center_x_norm IS NULL OR center_y_norm IS NULL,
         position_region = want_region FROM named
  UNION ALL SELECT 'color', dominant_color_name IS NULL OR dom_r IS NULL OR dom_g IS NULL OR dom_b IS NULL OR width IS NULL OR height IS NULL,
         CASE WHEN width = 0 OR height = 0
              THEN dominant_color_name = 'unknown' AND dom_r = 0 AND dom_g = 0 AND dom_b = 0
              ELSE dominant_color_name = want_color END FROM named
  UNION ALL SELECT 'window', batch_window_start IS NULL OR batch_window_end IS NULL OR source_type IS NULL OR timestamp_sec IS NULL,
         batch_window_start = want_start AND batch_window_end = CAST(want_start AS BIGINT) + 10 FROM named
)
SELECT "check", count(*) FILTER (WHERE NOT has_null) AS rows_checked,
  count(*) FILTER (WHERE NOT has_null AND NOT coalesce(ok, false)) AS rows_mismatched,
  count(*) FILTER (WHERE has_null) AS rows_null
FROM checks GROUP BY 1
