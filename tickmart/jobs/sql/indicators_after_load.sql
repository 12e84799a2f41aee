WITH fact_daily_stock AS MATERIALIZED ({{loaded_prices}}), series AS ({{price_series}})
SELECT * FROM ({{moving_averages}}) JOIN ({{relative_strength}}) USING (ticker, date_key)
