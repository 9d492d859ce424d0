-- Shipped sales per country and year (DuckDB).
SELECT COUNTRY, YEAR_ID, CAST(round(sum(CAST(SALES AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_sales,
  count(ORDERNUMBER) AS total_orders
FROM dealer_orders WHERE SALES > 0 AND STATUS = 'Shipped'
GROUP BY COUNTRY, YEAR_ID ORDER BY YEAR_ID, total_sales DESC
