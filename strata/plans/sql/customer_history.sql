-- Every distinct customer version with validity from its create date to the day before the next one.
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date AS valid_from,
       CAST(next_date - 1 AS DATE) AS valid_to,
       is_last AS is_current,
       TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *,
         lead(cst_create_date) OVER w AS next_date,
         lead(cst_id) OVER w IS NULL AS is_last
  FROM (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL) v
  WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST)
) h
