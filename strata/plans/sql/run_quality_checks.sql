-- Row count of each of the sixteen checks; checks pass when empty, profiles have no verdict.
SELECT 'check_customer_key' AS check_name, 'check' AS kind, count(*) AS result_rows, count(*) = 0 AS passed FROM check_customer_key
UNION ALL SELECT 'check_customer_spaces', 'check', count(*), count(*) = 0 FROM check_customer_spaces
UNION ALL SELECT 'profile_marital_status', 'profile', count(*), NULL FROM profile_marital_status
UNION ALL SELECT 'check_product_key', 'check', count(*), count(*) = 0 FROM check_product_key
UNION ALL SELECT 'check_product_spaces', 'check', count(*), count(*) = 0 FROM check_product_spaces
UNION ALL SELECT 'check_product_cost', 'check', count(*), count(*) = 0 FROM check_product_cost
UNION ALL SELECT 'profile_product_line', 'profile', count(*), NULL FROM profile_product_line
UNION ALL SELECT 'check_product_dates', 'check', count(*), count(*) = 0 FROM check_product_dates
UNION ALL SELECT 'check_raw_due_date', 'check', count(*), count(*) = 0 FROM check_raw_due_date
UNION ALL SELECT 'check_sales_dates', 'check', count(*), count(*) = 0 FROM check_sales_dates
UNION ALL SELECT 'check_sales_amounts', 'check', count(*), count(*) = 0 FROM check_sales_amounts
UNION ALL SELECT 'check_birthdates', 'check', count(*), count(*) = 0 FROM check_birthdates
UNION ALL SELECT 'profile_gender', 'profile', count(*), NULL FROM profile_gender
UNION ALL SELECT 'profile_country', 'profile', count(*), NULL FROM profile_country
UNION ALL SELECT 'check_category_spaces', 'check', count(*), count(*) = 0 FROM check_category_spaces
UNION ALL SELECT 'profile_maintenance', 'profile', count(*), NULL FROM profile_maintenance
