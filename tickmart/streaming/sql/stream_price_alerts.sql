WITH live AS (
    SELECT * FROM ({{closing_quotes}}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker ORDER BY line_id)
)
SELECT line_id, ticker, trade_date, lag(close_price) OVER (PARTITION BY ticker ORDER BY line_id) AS previous_close,
    close_price, close_price::DOUBLE / previous_close::DOUBLE - 1 AS move
FROM live
QUALIFY abs(close_price - previous_close) * 10 >= previous_close
