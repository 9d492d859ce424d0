-- How a latest-wins merge treats each id (DuckDB).
WITH r AS (
  SELECT detection_id, ingestion_date, 0 AS staging FROM warehouse_objects
  UNION ALL SELECT detection_id, ingestion_date, 1 AS staging FROM stage_rows
), best AS (
  SELECT detection_id, max(staging) AS in_staging, min(staging) AS only_staging,
    arg_max(staging, (ingestion_date IS NOT NULL, coalesce(ingestion_date, ''), staging)) AS winner
  FROM r GROUP BY detection_id
)
SELECT CASE WHEN only_staging = 1 THEN 'insert' WHEN in_staging = 0 THEN 'untouched'
            WHEN winner = 1 THEN 'replace' ELSE 'keep' END AS outcome, count(*) AS ids
FROM best GROUP BY 1
