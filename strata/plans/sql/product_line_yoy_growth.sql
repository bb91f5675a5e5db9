-- Yearly sales per product line with growth over the previous calendar year.
SELECT y.product_line, y.order_year, y.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales <> 0 THEN (y.total_sales - p.total_sales) / p.total_sales END AS growth
FROM (SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
      FROM fct_enriched WHERE order_date IS NOT NULL GROUP BY 1, 2) y
LEFT JOIN (SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year,
                  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
           FROM fct_enriched WHERE order_date IS NOT NULL GROUP BY 1, 2) p
  ON p.product_line IS NOT DISTINCT FROM y.product_line AND p.order_year = y.order_year - 1
