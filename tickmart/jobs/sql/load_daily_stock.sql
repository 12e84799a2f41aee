SELECT line_id - (SELECT min(line_id) FROM price_feed)
    + (SELECT coalesce(max(stock_fact_key), 0) + 1 FROM fact_daily_stock)
        AS stock_fact_key,
    * EXCLUDE (line_id)
FROM ({{added_prices}})
