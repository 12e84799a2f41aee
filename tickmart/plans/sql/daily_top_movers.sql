WITH moves AS (
    SELECT * FROM fact_daily_stock JOIN dim_company USING (company_key)
    WHERE close_price > 0 AND daily_return IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date_key ORDER BY stock_fact_key) = 1
)
SELECT date_key, if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (PARTITION BY date_key, side ORDER BY abs(daily_return) DESC, ticker) AS position,
    ticker, sector, daily_return
FROM moves
WHERE daily_return != 0
QUALIFY position <= 10
