-- Rows stamped more than an hour before an earlier arrival (DuckDB).
WITH s AS (
  SELECT ingest_seq, detection_id, ingestion_date,
    CASE WHEN regexp_full_match(ingestion_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(ingestion_date, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM detection_feed
), h AS (
  SELECT *, max(ts) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM s
)
SELECT ingest_seq, detection_id, ingestion_date, CAST(epoch(hi) - epoch(ts) AS BIGINT) AS lag_seconds
FROM h WHERE ts IS NOT NULL AND epoch(hi) - epoch(ts) > 3600
