-- Orders dated over 90 days before the latest date of earlier-numbered orders in their branch.
SELECT order_number, order_date, prior_max_date, CAST(prior_max_date - order_date AS INTEGER) AS days_late
FROM (
  SELECT order_number, order_date,
         max(order_date) OVER (PARTITION BY substr(order_number, 1, 4) ORDER BY order_number
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
  FROM (SELECT sls_ord_num AS order_number, min(sls_order_dt) AS order_date
        FROM silver_crm_sales GROUP BY sls_ord_num HAVING min(sls_order_dt) IS NOT NULL) o
) t
WHERE prior_max_date - order_date > 90
