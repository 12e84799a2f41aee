SELECT sector, count(DISTINCT ticker) AS companies, sum(market_cap) / 1e12 AS total_market_cap_t
FROM ({{newest_prices}})
GROUP BY sector
