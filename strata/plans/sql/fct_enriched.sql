-- The sales fact with the attributes of its customer and product dimension rows.
SELECT f.*, dc.customer_number, dc.country, dc.gender, dc.marital_status, dc.birthdate,
       dp.category, dp.product_name, dp.product_line
FROM fct_sales f
LEFT JOIN dim_customers dc ON dc.customer_key = f.customer_key
LEFT JOIN dim_products dp ON dp.product_key = f.product_key
