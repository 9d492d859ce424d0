-- One run's summary as (section, item, value) rows (DuckDB).
WITH s AS (SELECT DISTINCT source_id FROM detection_feed WHERE source_id IS NOT NULL AND source_id <> ''),
f AS (SELECT source_id, row_number() OVER (ORDER BY source_id) AS n FROM s ORDER BY source_id LIMIT 30),
m AS (SELECT path, lower(regexp_replace(regexp_replace(path, '^.*/', ''), '^.*\.', '')) AS ext,
        contains(regexp_replace(path, '^.*/', ''), '.') AS has_dot
      FROM media_files WHERE starts_with(path, '/data/media/') AND length(path) > 12)
SELECT 'dataset' AS section, 'rows' AS item, CAST(count(*) AS VARCHAR) AS value FROM detection_feed
UNION ALL SELECT 'dataset', 'sources', CAST(count(*) AS VARCHAR) FROM s
UNION ALL SELECT 'source_type', coalesce(nullif(source_type, ''), 'SIN_VALOR'), CAST(count(*) AS VARCHAR)
  FROM detection_feed GROUP BY 2
UNION ALL SELECT 'class_name', coalesce(nullif(class_name, ''), 'SIN_VALOR'), CAST(count(*) AS VARCHAR)
  FROM detection_feed GROUP BY 2
UNION ALL SELECT 'first_sources', CAST(n AS VARCHAR), source_id FROM f
UNION ALL SELECT 'media', 'images', CAST(count(*) FILTER (WHERE has_dot AND ext IN ('jpg', 'jpeg', 'png', 'bmp', 'webp')) AS VARCHAR) FROM m
UNION ALL SELECT 'media', 'videos', CAST(count(*) FILTER (WHERE has_dot AND ext IN ('mp4', 'avi', 'mov', 'mkv', 'webm')) AS VARCHAR) FROM m
UNION ALL SELECT 'staging', 'rows', CAST(count(*) AS VARCHAR) FROM stage_rows
UNION ALL SELECT 'staging', 'batches', CAST(count(DISTINCT (source_type, source_id, batch_window_start, batch_window_end)) AS VARCHAR) FROM stage_rows
