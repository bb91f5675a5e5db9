-- Customers, orders and sales by gender and marital status.
SELECT gender, marital_status, count(DISTINCT customer_key) AS customers,
       count(DISTINCT order_number) AS orders, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
FROM fct_enriched WHERE customer_key IS NOT NULL
GROUP BY gender, marital_status
