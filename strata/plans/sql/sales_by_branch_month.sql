-- Orders, their lines and sales, and those entered late, by branch and month of the order.
SELECT substr(o.sls_ord_num, 1, 4) AS branch, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       count(*) AS orders, CAST(sum(o.lines) AS BIGINT) AS lines, CAST(sum(o.sales) AS BIGINT) AS total_sales,
       count(l.order_number) AS late_orders
FROM (SELECT sls_ord_num, min(sls_order_dt) AS order_date, count(*) AS lines, coalesce(sum(sls_sales), 0) AS sales
      FROM silver_crm_sales GROUP BY sls_ord_num) o
LEFT JOIN late_entered_orders l ON l.order_number = o.sls_ord_num
GROUP BY 1, 2
