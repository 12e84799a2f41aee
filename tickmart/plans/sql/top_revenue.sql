SELECT company_key, ticker, company_name, revenue / 1e9 AS revenue_b, net_income / 1e9 AS net_income_b,
    gross_margin, net_margin, roe, roa
FROM ({{newest_statements}})
WHERE date_key = (SELECT max(date_key) FROM fact_financials)
ORDER BY revenue DESC NULLS LAST, ticker, company_key
LIMIT 20
