WITH caps AS (
    SELECT *, row_number() OVER (PARTITION BY issuer ORDER BY market_cap DESC NULLS LAST, company_key) = 1 AS is_largest
    FROM ({{newest_prices}}) JOIN ({{issuers}}) USING (ticker)
)
SELECT sector, count(*) FILTER (is_largest) AS issuers, sum(market_cap) FILTER (is_largest) / 1e12 AS issuer_market_cap_t,
    sum(market_cap) / 1e12 AS total_market_cap_t
FROM caps
GROUP BY sector
