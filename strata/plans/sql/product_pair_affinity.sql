-- Product pairs bought together in at least three orders, with support.
WITH lines AS (SELECT DISTINCT order_number, product_key FROM fct_sales WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS orders_together,
       count(*) / (SELECT count(DISTINCT order_number) FROM fct_sales) AS support
FROM lines a JOIN lines b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2
HAVING count(*) >= 3
