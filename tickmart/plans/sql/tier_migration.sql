WITH tiers AS (
    SELECT ticker, date_trunc('quarter', strptime(date_key::VARCHAR, '%Y%m%d')) AS start,
        arg_max({{size_tier}}, date_key) AS tier
    FROM ({{cap_series}})
    GROUP BY ALL
)
SELECT year(own.start) AS year, quarter(own.start) AS quarter, coalesce(prior.tier, 'None') AS from_tier,
    own.tier AS to_tier, count(*) AS companies
FROM tiers own LEFT JOIN tiers prior ON prior.ticker = own.ticker AND prior.start = own.start - INTERVAL 3 MONTHS
GROUP BY ALL
