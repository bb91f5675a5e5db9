-- Current products and their total cost by category and product line.
SELECT category, product_line, count(*) AS product_count, CAST(sum(cost) AS BIGINT) AS total_cost
FROM dim_products
GROUP BY category, product_line
