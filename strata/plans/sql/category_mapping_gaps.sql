-- Product category ids with no category, with their versions, current products and sales.
WITH unmatched AS (
  SELECT * FROM silver_crm_products p
  WHERE NOT EXISTS (SELECT 1 FROM silver_erp_categories k WHERE upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
), sold AS (
  SELECT u.cat_id, count(*) AS sales_lines, CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS total_sales
  FROM unmatched u JOIN silver_crm_sales s ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(u.prd_key, ' '))
  WHERE u.prd_end_dt IS NULL
  GROUP BY u.cat_id
)
SELECT u.cat_id, count(*) AS product_versions, count(*) FILTER (WHERE u.prd_end_dt IS NULL) AS current_products,
       coalesce(any_value(sold.sales_lines), 0) AS sales_lines, CAST(coalesce(any_value(sold.total_sales), 0) AS BIGINT) AS total_sales
FROM unmatched u LEFT JOIN sold ON sold.cat_id IS NOT DISTINCT FROM u.cat_id
GROUP BY u.cat_id
