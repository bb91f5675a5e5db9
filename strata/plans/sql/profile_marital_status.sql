-- Distinct cleansed marital status values.
SELECT DISTINCT cst_marital_status FROM silver_crm_customers
