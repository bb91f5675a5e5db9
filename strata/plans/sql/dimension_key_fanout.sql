-- Natural keys with more than one dimension row.
SELECT 'customer' AS kind, CAST(customer_id AS VARCHAR) AS natural_key, count(*) AS dimension_rows
FROM dim_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', upper(rtrim(product_number, ' ')), count(*)
FROM dim_products GROUP BY upper(rtrim(product_number, ' ')) HAVING count(*) > 1
