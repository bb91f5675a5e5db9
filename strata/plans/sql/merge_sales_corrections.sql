-- Stored cleansed lines of pairs not delivered, plus every delivered line.
SELECT * FROM silver_crm_sales s
WHERE NOT EXISTS (
  SELECT 1 FROM delivered_sales d
  WHERE upper(rtrim(d.sls_ord_num, ' ')) IS NOT DISTINCT FROM upper(rtrim(s.sls_ord_num, ' '))
    AND upper(rtrim(d.sls_prd_key, ' ')) IS NOT DISTINCT FROM upper(rtrim(s.sls_prd_key, ' ')))
UNION ALL
SELECT * FROM delivered_sales
