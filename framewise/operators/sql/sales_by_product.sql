-- Shipped sales per product line (DuckDB).
SELECT PRODUCTLINE, CAST(round(sum(CAST(SALES AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_sales,
  CAST(round(avg(CAST(SALES AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_sales,
  count(ORDERNUMBER) AS total_orders
FROM dealer_orders WHERE SALES > 0 AND STATUS = 'Shipped'
GROUP BY PRODUCTLINE ORDER BY total_sales DESC
