-- Distinct maintenance flags ignoring case and trailing spaces.
SELECT min(maintenance) AS maintenance
FROM silver_erp_categories
GROUP BY upper(rtrim(maintenance, ' '))
