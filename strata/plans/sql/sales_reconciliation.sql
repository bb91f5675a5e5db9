-- Sizes after each join, by making the joins; each step is the difference from the one before.
WITH with_customers AS (
  SELECT s.* FROM silver_crm_sales s LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
), sizes AS (
  SELECT 1 AS place, 'raw' AS step, count(*) AS lines, coalesce(sum(sls_sales), 0) AS sales FROM crm_sales_details
  UNION ALL SELECT 2, 'amount_repair', count(*), coalesce(sum(sls_sales), 0) FROM silver_crm_sales
  UNION ALL SELECT 3, 'customer_repeats', count(*), coalesce(sum(sls_sales), 0) FROM with_customers
  UNION ALL SELECT 4, 'product_repeats', count(*), coalesce(sum(sales_amount), 0) FROM fct_sales
)
SELECT step, CAST(lines - lag(lines, 1, 0) OVER (ORDER BY place) AS BIGINT) AS line_count,
       CAST(sales - lag(sales, 1, 0) OVER (ORDER BY place) AS BIGINT) AS sales_amount
FROM sizes
UNION ALL SELECT 'fact', count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fct_sales
