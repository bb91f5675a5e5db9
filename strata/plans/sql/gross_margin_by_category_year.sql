-- Revenue, cost at the valid version and margin by category and year.
SELECT category_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(CAST(quantity AS BIGINT) * version_cost), 0) AS BIGINT) AS cost,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) - CAST(coalesce(sum(CAST(quantity AS BIGINT) * version_cost), 0) AS BIGINT) AS margin
FROM sales_fact_point_in_time
WHERE order_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY category_id, year(order_date)
