-- Distinct cleansed product lines.
SELECT DISTINCT prd_line FROM silver_crm_products
