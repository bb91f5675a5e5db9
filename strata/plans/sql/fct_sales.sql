-- Every cleansed order line with the keys of its customer and current product.
SELECT s.sls_ord_num AS order_number, dp.product_key, dc.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_crm_sales s
LEFT JOIN dim_customers dc ON dc.customer_id = s.sls_cust_id
LEFT JOIN dim_products dp ON upper(rtrim(dp.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
