-- Category rows whose category, subcategory or maintenance starts with a space.
SELECT * FROM silver_erp_categories
WHERE cat LIKE ' %' OR subcat LIKE ' %' OR maintenance LIKE ' %'
