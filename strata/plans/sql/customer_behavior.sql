-- Per customer: orders, sales, quantity, first and last order, days since the last.
SELECT customer_key, count(DISTINCT order_number) AS order_count,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS days_since_last
FROM fct_sales
WHERE customer_key IS NOT NULL
GROUP BY customer_key
