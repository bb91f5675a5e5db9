-- Shipping lead time and late lines per order year.
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines,
       count(sls_ship_dt) AS shipped_lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS late_lines
FROM silver_crm_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY 1
