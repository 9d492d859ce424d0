-- Most recently modified annotated image and video (DuckDB).
WITH k AS (
  SELECT CASE WHEN starts_with(path, '/data/output/annotated/images/') AND length(path) > 30 THEN 'image'
              WHEN starts_with(path, '/data/output/annotated/videos/') AND length(path) > 30 THEN 'video' END AS kind,
    path, modification_time
  FROM media_files
)
SELECT kind, arg_max(path, (modification_time, path)) AS path, max(modification_time) AS modification_time
FROM k WHERE kind IS NOT NULL GROUP BY kind
