WITH winners AS (
    SELECT * FROM ({{price_lines}}) JOIN ({{current_keys}}) USING (ticker)
    WHERE {{is_valid_line}}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY date_key, company_key)
), fact_daily_stock AS MATERIALIZED (
    SELECT date_key, company_key, if(line_id IS NULL, old.close_price, winners.close_price) AS close_price,
        row_number() OVER (ORDER BY old.stock_fact_key NULLS LAST, line_id) AS stock_fact_key
    FROM main.fact_daily_stock old FULL JOIN winners USING (date_key, company_key)
), series AS ({{price_series}})
SELECT * FROM ({{moving_averages}}) JOIN ({{relative_strength}}) USING (ticker, date_key)
