-- Every ticker with the smallest ticker that shared names lead to, and the number that they lead to.
WITH RECURSIVE names AS (
    SELECT DISTINCT ticker, lower(trim(company_name, ' ')) AS name FROM dim_company WHERE trim(company_name, ' ') != ''
), links AS (
    SELECT DISTINCT one.ticker AS near, other.ticker AS far FROM names one JOIN names other USING (name)
), reach(ticker, reached) AS (
    SELECT ticker, ticker FROM dim_company
    UNION
    SELECT ticker, far FROM reach JOIN links ON near = reached
)
SELECT ticker, min(reached) AS issuer, count(*) AS tickers FROM reach GROUP BY ticker
