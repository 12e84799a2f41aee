SELECT company_key, ticker, company_name, revenue / 1e9 AS revenue_b, net_income / 1e9 AS net_income_b,
    COLUMNS('^(gross_margin|net_margin|roe|roa)$') * 1e2 AS '\1_pct'
FROM ({{newest_statements}})
