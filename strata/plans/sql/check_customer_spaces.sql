-- Cleansed customer numbers that start with a space.
SELECT cst_key FROM silver_crm_customers WHERE cst_key LIKE ' %'
