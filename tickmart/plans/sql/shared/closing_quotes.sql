-- The price lines with a ticker, a date and a positive close.
SELECT line_id, received_at, ticker, day AS trade_date, price AS close_price
FROM (
    SELECT *, trade_date AS date_text, {{feed_date}} AS day, try_cast(close_price AS DECIMAL(12, 2)) AS price
    FROM price_feed
    WHERE ticker != '' AND regexp_full_match(close_price, {{decimal_pattern}})
)
WHERE day IS NOT NULL AND price > 0
