-- Shipped sales per deal size (DuckDB).
SELECT DEALSIZE, CAST(round(sum(CAST(SALES AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_sales,
  count(ORDERNUMBER) AS total_orders,
  CAST(round(avg(CAST(SALES AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_sales
FROM dealer_orders WHERE SALES > 0 AND STATUS = 'Shipped'
GROUP BY DEALSIZE ORDER BY total_sales DESC
