SELECT sector, date_key // 10000 AS year, (date_key // 100 % 100 + 2) // 3 AS quarter,
    sum(revenue) / 1e9 AS total_revenue_b, avg(pe_ratio) AS avg_pe, sum(net_income) / 1e9 AS total_net_income_b
FROM fact_financials JOIN fact_valuation USING (company_key, date_key) JOIN dim_company USING (company_key)
WHERE is_current
GROUP BY ALL
