-- The ten customers with the highest sales per country.
SELECT country, CAST(rnk AS INTEGER) AS rank, customer_key, customer_number, total_sales
FROM (
  SELECT country, customer_key, customer_number, total_sales,
         row_number() OVER (PARTITION BY country ORDER BY total_sales DESC, customer_key ASC) AS rnk
  FROM (SELECT customer_key, country, customer_number, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
        FROM fct_enriched WHERE customer_key IS NOT NULL
        GROUP BY customer_key, country, customer_number) t
) r
WHERE rnk <= 10
