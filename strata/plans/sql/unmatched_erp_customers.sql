-- ERP rows whose customer id matches no cleansed CRM customer.
SELECT 'demographics' AS kind, e.cid FROM silver_erp_customers e
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(e.cid, ' ')))
UNION ALL
SELECT 'location', l.cid FROM silver_erp_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_customers c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
