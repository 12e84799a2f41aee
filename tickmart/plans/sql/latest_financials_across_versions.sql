WITH newest AS (
    SELECT * EXCLUDE (company_key) FROM ({{statement_series}})
    QUALIFY date_key = max(date_key) OVER (PARTITION BY ticker)
), versions AS (
    SELECT DISTINCT ON (ticker) * FROM dim_company
    ORDER BY if(is_current, company_key, NULL) NULLS LAST, effective_date DESC, company_key DESC
)
SELECT company_key, ticker, company_name, revenue / 1e9 AS revenue_b, net_income / 1e9 AS net_income_b,
    COLUMNS('^(gross_margin|net_margin|roe|roa)$') * 1e2 AS '\1_pct'
FROM newest JOIN versions USING (ticker)
