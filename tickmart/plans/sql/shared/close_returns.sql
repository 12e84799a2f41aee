-- The price series with the change since the previous close and the previous market cap.
SELECT *,
    close_price::DOUBLE / (lag(close_price) OVER history)::DOUBLE - 1 AS close_return,
    (lag(market_cap) OVER history)::DOUBLE AS weight
FROM ({{price_series}})
WINDOW history AS (PARTITION BY ticker ORDER BY date_key)
