SELECT sector, count(*) AS companies, sum(market_cap) / 1e12 AS total_market_cap_t
FROM ({{year_end_prices}})
WHERE date_key = (SELECT max(date_key) FROM fact_daily_stock WHERE date_key <= 20251231)
GROUP BY sector
