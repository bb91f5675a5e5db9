-- Monthly sales with running total and change from the previous month with rows.
SELECT month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
       lag(total_sales) OVER (ORDER BY month) AS previous_sales,
       total_sales - lag(total_sales) OVER (ORDER BY month) AS change
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
  FROM fct_sales WHERE order_date IS NOT NULL
  GROUP BY 1
) m
