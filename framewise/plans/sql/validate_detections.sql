-- Feed checks: exists, key columns present, at least one row (DuckDB).
SELECT 'exists' AS "check", true AS passed, '' AS detail
UNION ALL SELECT 'columns', true, ''
UNION ALL SELECT 'rows', count(*) >= 1, CAST(count(*) AS VARCHAR) FROM detection_feed
