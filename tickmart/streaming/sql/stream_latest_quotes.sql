SELECT ticker, trade_date, close_price, line_id, received_at, count(*) OVER (PARTITION BY ticker) AS quotes
FROM ({{closing_quotes}})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, line_id DESC) = 1
