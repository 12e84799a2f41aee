WITH shares AS (
    SELECT *, market_cap::DOUBLE / sum(market_cap) OVER (PARTITION BY date_key) AS of_market,
        market_cap::DOUBLE / sum(market_cap) OVER (PARTITION BY date_key, sector) AS of_sector,
        row_number() OVER (PARTITION BY date_key, sector ORDER BY market_cap DESC) AS place
    FROM ({{cap_series}})
)
SELECT date_key, sector, count(*) AS companies, sum(of_market) AS market_share,
    sum(of_sector) FILTER (place <= 5) AS top5_share, sum(of_sector * of_sector) AS hhi
FROM shares
GROUP BY date_key, sector
