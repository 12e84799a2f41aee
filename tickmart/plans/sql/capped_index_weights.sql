-- Going down from the largest company, the first that fits under the limit sets the factor for the rest.
WITH ordered AS (
    SELECT *, count(*) OVER sectors AS companies, sum(market_cap) OVER sectors AS total,
        row_number() OVER (sectors ORDER BY market_cap DESC, ticker) - 1 AS larger,
        sum(market_cap) OVER (sectors ORDER BY market_cap, ticker DESC) AS rest
    FROM ({{cap_series}})
    WINDOW sectors AS (PARTITION BY date_key, sector)
), scaled AS (
    SELECT *, arg_min((10 - larger) / 10 / rest::DOUBLE, larger) FILTER ((10 - larger) * market_cap <= rest)
        OVER (PARTITION BY date_key, sector) AS factor
    FROM ordered
)
SELECT date_key, ticker, sector, market_cap::DOUBLE / total AS raw_weight,
    if(companies > 10, least(0.1, factor * market_cap), 1 / companies) AS weight
FROM scaled
