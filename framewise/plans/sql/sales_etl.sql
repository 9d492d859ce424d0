-- Rows read, kept by the shipped filter, and discarded (DuckDB).
SELECT count(*) AS rows_read, count(*) FILTER (WHERE SALES > 0 AND STATUS = 'Shipped') AS rows_kept,
  count(*) - count(*) FILTER (WHERE SALES > 0 AND STATUS = 'Shipped') AS rows_discarded
FROM dealer_orders
