-- Negative or missing product costs.
SELECT prd_cost FROM silver_crm_products WHERE prd_cost < 0 OR prd_cost IS NULL
