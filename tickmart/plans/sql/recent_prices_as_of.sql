SELECT stock_fact_key, ticker, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date,
    open_price, high_price, low_price, close_price, volume, market_cap / 1e9 AS market_cap_b, daily_return
FROM ({{year_end_prices}})
ORDER BY date_key DESC, ticker
LIMIT 100
