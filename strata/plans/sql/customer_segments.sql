-- Customers and sales by spend band and recency band.
SELECT CASE WHEN total_sales >= 5000 THEN 'high' WHEN total_sales >= 1000 THEN 'mid' ELSE 'low' END AS spend_band,
       CASE WHEN days_since_last <= 730 THEN 'active' WHEN days_since_last <= 1460 THEN 'lapsing' ELSE 'lost' END AS recency_band,
       count(*) AS customers, CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS total_sales
FROM customer_behavior
GROUP BY 1, 2
