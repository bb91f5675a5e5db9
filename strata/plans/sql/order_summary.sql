-- One row per order number.
SELECT order_number, count(*) AS line_count, count(DISTINCT product_key) AS product_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       min(order_date) AS order_date, min(customer_key) AS customer_key
FROM fct_sales
GROUP BY order_number
