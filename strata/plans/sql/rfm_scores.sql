-- Recency, frequency and spend scores in five near-equal groups.
SELECT customer_key, r AS recency, f AS frequency, m AS monetary,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_cell
FROM (
  SELECT customer_key,
         CAST(ntile(5) OVER (ORDER BY days_since_last DESC, customer_key ASC) AS INTEGER) AS r,
         CAST(ntile(5) OVER (ORDER BY order_count ASC, customer_key ASC) AS INTEGER) AS f,
         CAST(ntile(5) OVER (ORDER BY total_sales ASC NULLS FIRST, customer_key ASC) AS INTEGER) AS m
  FROM customer_behavior WHERE last_order_date IS NOT NULL
) s
