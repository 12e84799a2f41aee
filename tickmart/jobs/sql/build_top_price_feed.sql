SELECT payload_id, ticker, trade_date, printf('%.1f', COLUMNS('.*_price')) AS '\0', volume, market_cap,
    printf('%.1f', daily_return) AS daily_return
FROM ({{capped_quotes}})
WHERE position = 1 AND ticker IN (SELECT symbol FROM ({{ranked_symbols}}) WHERE rank <= 50)
