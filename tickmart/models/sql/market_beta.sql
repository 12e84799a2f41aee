WITH moves AS (
    SELECT * FROM ({{close_returns}}) WHERE close_return IS NOT NULL
), market AS (
    SELECT date_key, sum(close_return * weight) / sum(weight) AS market_return FROM moves WHERE weight > 0 GROUP BY ALL
)
SELECT ticker, count(*) AS observations,
    if(max(market_return) - min(market_return) > 1e-9, regr_slope(close_return, market_return), NULL) AS beta,
    avg(close_return) - beta * avg(market_return) AS alpha
FROM moves JOIN market USING (date_key)
GROUP BY ticker
HAVING observations >= 20
