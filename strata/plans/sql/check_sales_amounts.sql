-- Distinct inconsistent, missing or non-positive amount triples, sorted nulls first.
SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM silver_crm_sales
WHERE NOT coalesce(sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                   AND sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0
                   AND sls_sales = sls_quantity * sls_price, false)
ORDER BY sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST, sls_price ASC NULLS FIRST
