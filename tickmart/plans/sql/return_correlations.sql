WITH series AS ({{close_returns}}), members AS (
    SELECT ticker FROM series
    WHERE date_key = (SELECT max(date_key) FROM fact_daily_stock)
    ORDER BY market_cap DESC NULLS LAST, ticker
    LIMIT 500
), moves AS (
    SELECT ticker, date_key, close_return AS move FROM series JOIN members USING (ticker) WHERE close_return IS NOT NULL
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS observations,
    if(least(max(a.move) - min(a.move), max(b.move) - min(b.move)) > 1e-9, corr(a.move, b.move), NULL) AS correlation
FROM moves a JOIN moves b ON a.date_key = b.date_key AND a.ticker < b.ticker
GROUP BY a.ticker, b.ticker
HAVING observations >= 20
