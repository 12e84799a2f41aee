WITH {{nightly_loads}}
SELECT fact_table, line_id, delivered_on, date_key, company_key, ticker, effective_date, expiry_date, is_current
FROM judged JOIN versions USING (company_key)
WHERE is_added
