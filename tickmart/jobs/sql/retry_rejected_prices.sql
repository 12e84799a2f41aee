SELECT date_key, company_key, line_id, open_price, high_price, low_price, close_price, volume, market_cap, daily_return
FROM ({{price_lines}}) JOIN ({{added_companies}}) USING (ticker)
WHERE {{is_valid_line}}
QUALIFY line_id = min(line_id) OVER (PARTITION BY date_key, company_key)
