-- Media files directly in the image and video folders, by extension (DuckDB).
WITH f AS (
  SELECT path, modification_time, length, regexp_replace(path, '^.*/', '') AS name FROM media_files
), e AS (
  SELECT *, CASE WHEN contains(name, '.') THEN lower(regexp_replace(name, '^.*\.', '')) END AS ext FROM f
)
SELECT path, CASE WHEN starts_with(path, '/data/media/images/') THEN 'image' ELSE 'video' END AS source_type,
  modification_time, length
FROM e
WHERE (starts_with(path, '/data/media/images/') AND NOT contains(substr(path, 20), '/') AND length(path) > 19
       AND ext IN ('jpg', 'jpeg', 'png', 'bmp', 'webp'))
   OR (starts_with(path, '/data/media/videos/') AND NOT contains(substr(path, 20), '/') AND length(path) > 19
       AND ext IN ('mp4', 'avi', 'mov', 'mkv', 'webm'))
