-- Distinct birth dates before 1924 or after the run date.
SELECT DISTINCT bdate FROM silver_erp_customers
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
