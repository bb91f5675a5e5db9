-- The five best-selling current products per category.
SELECT category, CAST(rnk AS INTEGER) AS rank, product_key, product_name, total_sales
FROM (
  SELECT category, product_key, product_name, total_sales,
         row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_key ASC) AS rnk
  FROM (SELECT product_key, category, product_name, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
        FROM fct_enriched WHERE product_key IS NOT NULL
        GROUP BY product_key, category, product_name) t
) r
WHERE rnk <= 5
