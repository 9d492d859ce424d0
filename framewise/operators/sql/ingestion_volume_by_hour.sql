-- Raw rows and distinct ids per stamp hour (DuckDB).
WITH s AS (
  SELECT detection_id,
    CASE WHEN regexp_full_match(ingestion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(ingestion_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM detection_feed
)
SELECT date_trunc('hour', ts) AS hour, count(*) AS rows, count(DISTINCT detection_id) AS distinct_ids
FROM s WHERE ts IS NOT NULL GROUP BY 1
