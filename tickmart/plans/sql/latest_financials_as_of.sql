WITH newest AS (
    SELECT DISTINCT ON (ticker) *
    FROM fact_financials JOIN ({{year_end_versions}}) USING (company_key)
    WHERE date_key <= 20251231
    ORDER BY date_key DESC, financial_key
)
SELECT valid_key AS company_key, ticker, company_name, revenue / 1e9 AS revenue_b, net_income / 1e9 AS net_income_b,
    COLUMNS('^(gross_margin|net_margin|roe|roa)$') * 1e2 AS '\1_pct'
FROM newest
