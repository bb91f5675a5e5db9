-- Product version ids that are null or repeated, with their row count.
SELECT prd_id, count(*) AS row_count
FROM silver_crm_products
GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL
