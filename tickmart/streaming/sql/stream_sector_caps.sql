WITH lines AS ({{price_lines}}), stored AS (FROM fact_daily_stock LIMIT 0)
SELECT date_key, sector, count(*) AS companies, sum(market_cap) / 1e12 AS total_market_cap_t
FROM ({{added_facts}}) JOIN dim_company USING (company_key)
GROUP BY date_key, sector
