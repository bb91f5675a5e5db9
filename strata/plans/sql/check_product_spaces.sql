-- Product names that start with a space.
SELECT prd_nm FROM silver_crm_products WHERE prd_nm LIKE ' %'
