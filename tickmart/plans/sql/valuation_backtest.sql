WITH closes AS (
    SELECT DISTINCT ON (ticker, month) ticker, strptime((date_key // 100)::VARCHAR, '%Y%m') AS month, close_price::DOUBLE AS close
    FROM fact_daily_stock JOIN dim_company USING (company_key)
    WHERE close_price > 0
    ORDER BY date_key DESC, stock_fact_key
), ratios AS (
    SELECT DISTINCT ON (ticker, month) ticker, strptime((date_key // 100)::VARCHAR, '%Y%m') AS month, pe_ratio
    FROM fact_valuation JOIN dim_company USING (company_key)
    WHERE pe_ratio > 0
    ORDER BY date_key DESC, valuation_key
), formed AS (
    SELECT ticker, month + INTERVAL 1 MONTH AS month, pe_ratio, close AS entry FROM closes JOIN ratios USING (ticker, month)
), held AS (
    SELECT strftime(month, '%Y%m')::INT AS month_key, coalesce(close / entry - 1, 0) AS gain,
        (1 + 5 * (row_number() OVER (PARTITION BY month ORDER BY pe_ratio, ticker) - 1) // count(*) OVER (PARTITION BY month))::INT AS quintile,
        avg(gain) OVER (PARTITION BY month) AS market
    FROM formed LEFT JOIN closes USING (ticker, month)
)
SELECT month_key, quintile, count(*) AS members, avg(gain) AS portfolio_return, avg(gain) - max(market) AS excess_return,
    product(1 + avg(gain)) OVER (PARTITION BY quintile ORDER BY month_key) AS growth
FROM held
WHERE month_key <= (SELECT max(date_key) // 100 FROM fact_daily_stock)
GROUP BY month_key, quintile
