-- Typed, first-copy, rule-checked detections with 10-second windows (DuckDB).
WITH text AS (
  SELECT ingest_seq,
  CASE WHEN detection_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE detection_id END AS detection_id,
  CASE WHEN source_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_type END AS source_type,
  CASE WHEN source_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE source_id END AS source_id,
  CASE WHEN frame_number IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE frame_number END AS frame_number,
  CASE WHEN local_object_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE local_object_id END AS local_object_id,
  CASE WHEN class_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE class_id END AS class_id,
  CASE WHEN class_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE class_name END AS class_name,
  CASE WHEN confidence IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE confidence END AS confidence,
  CASE WHEN x_min IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE x_min END AS x_min,
  CASE WHEN y_min IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE y_min END AS y_min,
  CASE WHEN x_max IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE x_max END AS x_max,
  CASE WHEN y_max IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE y_max END AS y_max,
  CASE WHEN width IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE width END AS width,
  CASE WHEN height IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE height END AS height,
  CASE WHEN area_pixels IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE area_pixels END AS area_pixels,
  CASE WHEN frame_width IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE frame_width END AS frame_width,
  CASE WHEN frame_height IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE frame_height END AS frame_height,
  CASE WHEN bbox_area_ratio IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE bbox_area_ratio END AS bbox_area_ratio,
  CASE WHEN center_x IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE center_x END AS center_x,
  CASE WHEN center_y IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE center_y END AS center_y,
  CASE WHEN center_x_norm IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE center_x_norm END AS center_x_norm,
  CASE WHEN center_y_norm IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE center_y_norm END AS center_y_norm,
  CASE WHEN position_region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE position_region END AS position_region,
  CASE WHEN dominant_color_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dominant_color_name END AS dominant_color_name,
  CASE WHEN dom_r IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dom_r END AS dom_r,
  CASE WHEN dom_g IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dom_g END AS dom_g,
  CASE WHEN dom_b IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE dom_b END AS dom_b,
  CASE WHEN timestamp_sec IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE timestamp_sec END AS timestamp_sec,
  CASE WHEN fps IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE fps END AS fps,
  CASE WHEN ingestion_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE ingestion_date END AS ingestion_date,
  CASE WHEN has_backpack IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE has_backpack END AS has_backpack,
  CASE WHEN has_cellphone IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE has_cellphone END AS has_cellphone,
  CASE WHEN nearby_objects_count IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE nearby_objects_count END AS nearby_objects_count
  FROM detection_feed
), firsts AS (
  SELECT * FROM text
  WHERE detection_id IS NOT NULL AND source_type IS NOT NULL
    AND source_id IS NOT NULL AND class_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY ingest_seq) = 1
), typed AS (
  SELECT
    detection_id,
    source_type,
    source_id,
    CASE WHEN (CASE WHEN regexp_full_match(trim(frame_number, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_number, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(frame_number, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_number, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(frame_number, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_number, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS frame_number,
    CASE WHEN (CASE WHEN regexp_full_match(trim(local_object_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(local_object_id, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(local_object_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(local_object_id, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(local_object_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(local_object_id, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS local_object_id,
    CASE WHEN (CASE WHEN regexp_full_match(trim(class_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(class_id, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(class_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(class_id, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(class_id, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(class_id, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS class_id,
    class_name,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(confidence, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(confidence, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(confidence, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(confidence, ' ') AS DOUBLE) END) ELSE 0.0 END AS confidence,
    CASE WHEN (CASE WHEN regexp_full_match(trim(x_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x_min, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(x_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x_min, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(x_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x_min, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS x_min,
    CASE WHEN (CASE WHEN regexp_full_match(trim(y_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y_min, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(y_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y_min, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(y_min, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y_min, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS y_min,
    CASE WHEN (CASE WHEN regexp_full_match(trim(x_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x_max, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(x_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x_max, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(x_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x_max, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS x_max,
    CASE WHEN (CASE WHEN regexp_full_match(trim(y_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y_max, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(y_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y_max, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(y_max, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(y_max, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS y_max,
    CASE WHEN (CASE WHEN regexp_full_match(trim(width, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(width, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(width, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(width, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(width, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(width, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS width,
    CASE WHEN (CASE WHEN regexp_full_match(trim(height, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(height, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(height, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(height, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(height, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(height, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS height,
    CASE WHEN (CASE WHEN regexp_full_match(trim(area_pixels, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(area_pixels, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(area_pixels, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(area_pixels, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(area_pixels, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(area_pixels, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS area_pixels,
    CASE WHEN (CASE WHEN regexp_full_match(trim(frame_width, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_width, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(frame_width, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_width, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(frame_width, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_width, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS frame_width,
    CASE WHEN (CASE WHEN regexp_full_match(trim(frame_height, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_height, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(frame_height, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_height, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(frame_height, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(frame_height, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS frame_height,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(bbox_area_ratio, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(bbox_area_ratio, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(bbox_area_ratio, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(bbox_area_ratio, ' ') AS DOUBLE) END) ELSE 0.0 END AS bbox_area_ratio,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(center_x, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_x, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(center_x, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_x, ' ') AS DOUBLE) END) ELSE 0.0 END AS center_x,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(center_y, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_y, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(center_y, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_y, ' ') AS DOUBLE) END) ELSE 0.0 END AS center_y,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(center_x_norm, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_x_norm, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(center_x_norm, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_x_norm, ' ') AS DOUBLE) END) ELSE 0.0 END AS center_x_norm,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(center_y_norm, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_y_norm, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(center_y_norm, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(center_y_norm, ' ') AS DOUBLE) END) ELSE 0.0 END AS center_y_norm,
    position_region,
    dominant_color_name,
    CASE WHEN (CASE WHEN regexp_full_match(trim(dom_r, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_r, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(dom_r, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_r, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(dom_r, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_r, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS dom_r,
    CASE WHEN (CASE WHEN regexp_full_match(trim(dom_g, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_g, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(dom_g, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_g, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(dom_g, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_g, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS dom_g,
    CASE WHEN (CASE WHEN regexp_full_match(trim(dom_b, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_b, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(dom_b, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_b, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(dom_b, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(dom_b, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS dom_b,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(timestamp_sec, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(timestamp_sec, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(timestamp_sec, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(timestamp_sec, ' ') AS DOUBLE) END) ELSE 0.0 END AS timestamp_sec,
    CASE WHEN isfinite((CASE WHEN regexp_full_match(trim(fps, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fps, ' ') AS DOUBLE) END)) THEN (CASE WHEN regexp_full_match(trim(fps, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(fps, ' ') AS DOUBLE) END) ELSE 0.0 END AS fps,
    ingestion_date,
    coalesce(lower(has_backpack) IN ('true', '1', 'yes', 'si', 'sí'), false) AS has_backpack,
    coalesce(lower(has_cellphone) IN ('true', '1', 'yes', 'si', 'sí'), false) AS has_cellphone,
    CASE WHEN (CASE WHEN regexp_full_match(trim(nearby_objects_count, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nearby_objects_count, ' ') AS DOUBLE) END) > -2147483649.0 AND (CASE WHEN regexp_full_match(trim(nearby_objects_count, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nearby_objects_count, ' ') AS DOUBLE) END) < 2147483648.0 THEN CAST(trunc((CASE WHEN regexp_full_match(trim(nearby_objects_count, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(nearby_objects_count, ' ') AS DOUBLE) END)) AS INTEGER) ELSE 0 END AS nearby_objects_count
  FROM firsts
), valid AS (
  SELECT * FROM typed
  WHERE confidence BETWEEN 0 AND 1 AND width > 0 AND height > 0
    AND x_max > x_min AND y_max > y_min
), windowed AS (
  SELECT *, CASE WHEN source_type = 'image' THEN 0
                 WHEN floor(timestamp_sec / 10) * 10 >= -2147483648
                      AND floor(timestamp_sec / 10) * 10 + 10 <= 2147483647
                 THEN CAST(floor(timestamp_sec / 10) * 10 AS INTEGER) ELSE 0 END AS batch_window_start
  FROM valid
)
SELECT *, batch_window_start + 10 AS batch_window_end FROM windowed
