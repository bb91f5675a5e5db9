-- Order lines matched to the product version valid on their order date.
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       p.prd_id AS product_id, p.cat_id AS category_id, p.prd_start_dt AS version_start,
       p.prd_cost AS version_cost, s.sls_sales AS sales_amount, s.sls_quantity AS quantity
FROM silver_crm_sales s
LEFT JOIN silver_crm_products p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
