-- Each ticker's first-loaded statement per date.
SELECT ticker, sector, fact.*, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date
FROM fact_financials fact JOIN dim_company USING (company_key)
QUALIFY row_number() OVER (PARTITION BY ticker, date_key ORDER BY financial_key) = 1
