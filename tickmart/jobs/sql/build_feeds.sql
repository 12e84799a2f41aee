WITH records AS (
    SELECT 'tickers' AS feed, symbol AS ticker, printf('%.0f', cap)::DOUBLE AS control FROM ({{ranked_symbols}})
    UNION ALL SELECT 'companies', ticker, employees FROM ({{overviews}})
    UNION ALL SELECT 'stock_data', ticker, volume FROM ({{payload_quotes}}) WHERE position = 1
    UNION ALL SELECT 'financials', ticker, printf('%.1f', revenue)::DOUBLE FROM ({{income_statements}})
)
SELECT feed, count(*) AS row_count, count(DISTINCT ticker) AS tickers, sum(control) AS control_total
FROM records
WHERE {{is_listed}}
GROUP BY feed
