-- Each category's share of its year's sales.
SELECT order_year, category, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY order_year) <> 0
            THEN total_sales / sum(total_sales) OVER (PARTITION BY order_year) END AS share
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category,
             CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
      FROM fct_enriched WHERE order_date IS NOT NULL
      GROUP BY 1, 2) t
