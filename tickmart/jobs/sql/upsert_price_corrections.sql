WITH winners AS (
    SELECT * FROM ({{price_lines}}) JOIN ({{current_keys}}) USING (ticker)
    WHERE {{is_valid_line}}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY date_key, company_key)
), differing AS (
    SELECT date_key, company_key, open_price, high_price, low_price, close_price, volume, market_cap, daily_return
    FROM winners
    EXCEPT
    SELECT * EXCLUDE (stock_fact_key) FROM fact_daily_stock
)
SELECT date_key, company_key, if(stock_fact_key IS NULL, 'inserted', 'updated') AS action, line_id,
    differing.* EXCLUDE (date_key, company_key), old.close_price AS old_close_price
FROM differing JOIN winners USING (date_key, company_key) LEFT JOIN fact_daily_stock old USING (date_key, company_key)
