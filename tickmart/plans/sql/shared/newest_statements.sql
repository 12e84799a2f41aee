-- Each current company version with its own newest statement.
SELECT *
FROM fact_financials JOIN dim_company USING (company_key)
WHERE is_current
QUALIFY date_key = max(date_key) OVER (PARTITION BY company_key)
