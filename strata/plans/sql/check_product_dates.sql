-- Product versions whose end date is before their start date.
SELECT * FROM silver_crm_products WHERE prd_end_dt < prd_start_dt
