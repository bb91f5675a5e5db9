-- Active customers per first-order month and months since it.
WITH active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fct_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY customer_key
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_key) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
