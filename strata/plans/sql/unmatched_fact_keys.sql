-- Fact rows and sales lacking a customer, product or order date.
SELECT 'all_rows' AS kind, count(*) AS rows, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales FROM fct_sales
UNION ALL
SELECT 'no_customer', count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fct_sales WHERE customer_key IS NULL
UNION ALL
SELECT 'no_product', count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fct_sales WHERE product_key IS NULL
UNION ALL
SELECT 'no_order_date', count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM fct_sales WHERE order_date IS NULL
