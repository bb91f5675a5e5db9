-- Distinct countries ignoring case and trailing spaces, smallest original value, sorted.
SELECT min(cntry) AS cntry
FROM silver_erp_locations
GROUP BY upper(rtrim(cntry, ' '))
ORDER BY upper(rtrim(cntry, ' ')) ASC NULLS FIRST
