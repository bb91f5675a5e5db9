-- Customer versions as date ranges, joined to the order lines by customer and date.
WITH days AS (
  SELECT DISTINCT cst_id, cst_create_date FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
), ranges AS (
  SELECT cst_id, cst_create_date, lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) AS until FROM days
), versions AS (
  SELECT r.until, c.* FROM ranges r JOIN crm_cust_info c ON r.cst_id = c.cst_id AND r.cst_create_date = c.cst_create_date
  QUALIFY row_number() OVER (PARTITION BY c.cst_id, c.cst_create_date ORDER BY c.cst_key DESC NULLS LAST, c.cst_firstname DESC NULLS LAST,
    c.cst_lastname DESC NULLS LAST, c.cst_marital_status DESC NULLS LAST, c.cst_gndr DESC NULLS LAST) = 1
)
SELECT s.sls_ord_num AS order_number, s.sls_order_dt AS order_date, s.sls_cust_id AS customer_id,
       v.cst_create_date AS customer_version_start, v.cst_key AS customer_number,
       trim(v.cst_firstname, ' ') AS first_name, trim(v.cst_lastname, ' ') AS last_name,
       if(v.cst_id IS NULL, NULL, coalesce(map {'S': 'Single', 'M': 'Married'}[upper(trim(v.cst_marital_status, ' '))], 'N/A')) AS marital_status,
       if(v.cst_id IS NULL, NULL, coalesce(map {'F': 'Female', 'M': 'Male'}[upper(trim(v.cst_gndr, ' '))], 'N/A')) AS gender,
       s.sls_prd_key AS product_number, p.prd_id AS product_id, p.cat_id AS category_id, p.prd_start_dt AS version_start, p.prd_cost AS version_cost,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity
FROM silver_crm_sales s
LEFT JOIN silver_crm_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
  AND s.sls_order_dt >= p.prd_start_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
LEFT JOIN versions v ON s.sls_cust_id = v.cst_id AND s.sls_order_dt >= v.cst_create_date AND (v.until IS NULL OR s.sls_order_dt < v.until)
