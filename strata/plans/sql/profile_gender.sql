-- Distinct cleansed ERP gender values.
SELECT DISTINCT gen FROM silver_erp_customers
