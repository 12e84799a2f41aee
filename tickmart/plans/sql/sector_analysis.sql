SELECT prices.sector, count(DISTINCT prices.ticker) AS companies, sum(market_cap) / 1e12 AS total_market_cap_t,
    avg(revenue) / 1e9 AS avg_revenue_b,
    avg(gross_margin) * 100 AS avg_gross_margin_pct,
    avg(net_margin) * 100 AS avg_net_margin_pct
FROM ({{newest_prices}}) prices LEFT JOIN ({{newest_statements}}) statements USING (company_key)
GROUP BY prices.sector
