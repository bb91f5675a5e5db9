-- Customers and sales by age band at the run date.
SELECT CASE WHEN birthdate IS NULL THEN 'unknown'
            WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       count(DISTINCT customer_key) AS customers,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
FROM (SELECT *, date_part('year', age(TIMESTAMP '2026-01-01', CAST(birthdate AS TIMESTAMP))) AS age
      FROM fct_enriched WHERE customer_key IS NOT NULL) t
GROUP BY 1
