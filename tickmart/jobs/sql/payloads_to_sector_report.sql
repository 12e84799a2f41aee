WITH companies AS (
    SELECT ticker, arg_min(sector, payload_id) AS sector
    FROM ({{overviews}})
    WHERE {{is_listed}} AND length(ticker) <= 10 AND length(sector) <= 50 AND try_cast(employees AS INT) IS NOT NULL
        AND greatest(length(company_name), length(industry), length(country)) <= 100
    GROUP BY ticker
), loaded AS (
    SELECT DISTINCT ticker, sector, market_cap, {{feed_date}} AS day
    FROM (SELECT *, trade_date AS date_text FROM ({{capped_quotes}})) JOIN companies USING (ticker)
    WHERE position = 1 AND try_cast(market_cap AS DECIMAL(18, 2)) IS NOT NULL
        AND try_cast(printf('%.1f', daily_return) AS DECIMAL(8, 6)) IS NOT NULL
        AND try_cast(printf('%.1f', COLUMNS('.*_price')) AS DECIMAL(12, 2)) IS NOT NULL
)
SELECT sector, count(*) AS companies, sum(market_cap) / 1e12 AS total_market_cap_t
FROM loaded
WHERE day = (SELECT max(day) FROM loaded)
GROUP BY sector
