SELECT company_key, ticker, company_name, sector, market_cap / 1e12 AS market_cap_t,
    rank() OVER (ORDER BY market_cap DESC NULLS LAST) AS rank
FROM ({{newest_prices}})
ORDER BY rank, ticker, company_key
LIMIT 50
