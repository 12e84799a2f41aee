WITH quotes AS (
    SELECT *, trade_date AS date_text, {{feed_date}} AS day FROM ({{payload_quotes}})
)
SELECT ticker, day AS trade_date, payload_id, open_price, high_price, low_price, close_price, volume, daily_return
FROM quotes
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY payload_id, position) = 1
