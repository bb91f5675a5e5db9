-- Accepted delivery lines of order-line feeds, cleansed like the stored lines.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
            ELSE CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
                 ELSE trunc(sls_sales / NULLIF(sls_quantity, 0)) END AS INTEGER) AS sls_price,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT NULLIF(f[1], '') AS sls_ord_num, NULLIF(f[2], '') AS sls_prd_key,
         TRY_CAST(NULLIF(f[3], '') AS BIGINT) AS sls_cust_id,
         TRY_CAST(NULLIF(f[4], '') AS INTEGER) AS sls_order_dt, TRY_CAST(NULLIF(f[5], '') AS INTEGER) AS sls_ship_dt,
         TRY_CAST(NULLIF(f[6], '') AS INTEGER) AS sls_due_dt, TRY_CAST(NULLIF(f[7], '') AS INTEGER) AS sls_sales,
         TRY_CAST(NULLIF(f[8], '') AS INTEGER) AS sls_quantity, TRY_CAST(NULLIF(f[9], '') AS INTEGER) AS sls_price
  FROM feed_line_checks
  WHERE table_name = 'crm_sales_details' AND failure IS NULL
) delivered
