-- Order lines ordered after their ship or due date.
SELECT * FROM silver_crm_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
