SELECT company_key, ticker, industry, count(*) OVER industries AS peers,
    rank() OVER (industries ORDER BY revenue DESC) AS revenue_rank,
    percent_rank() OVER (industries ORDER BY net_margin) AS margin_percentile,
    median(net_margin::DOUBLE) OVER industries AS median_net_margin
FROM ({{newest_statements}})
WHERE revenue IS NOT NULL AND net_margin IS NOT NULL
WINDOW industries AS (PARTITION BY industry)
