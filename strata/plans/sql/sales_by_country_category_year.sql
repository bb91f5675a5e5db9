-- Sales, lines and orders by country, category and order year.
SELECT country, category, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(*) AS line_count,
       count(DISTINCT order_number) AS order_count
FROM fct_enriched
GROUP BY country, category, year(order_date)
