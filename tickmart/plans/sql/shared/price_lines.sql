-- The price feed, typed and checked.
WITH typed AS (
    SELECT line_id, received_at, 9 AS width,
        [ticker, trade_date, open_price, high_price, low_price, close_price, volume, market_cap, daily_return]
            AS fields,
        {
            open_price: try_cast(open_price AS DECIMAL(12, 2)), high_price: try_cast(high_price AS DECIMAL(12, 2)),
            low_price: try_cast(low_price AS DECIMAL(12, 2)), close_price: try_cast(close_price AS DECIMAL(12, 2)),
            volume: if(regexp_full_match(volume, {{integer_pattern}}), try_cast(volume AS BIGINT), NULL),
            market_cap: try_cast(market_cap AS DECIMAL(18, 2)), daily_return: try_cast(daily_return AS DECIMAL(8, 6))
        } AS measures
    FROM price_feed
)
SELECT {{line_checks}} FROM typed
