-- Cleansed customer ids that are null or repeated, with their row count.
SELECT cst_id, count(*) AS row_count
FROM silver_crm_customers
GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
