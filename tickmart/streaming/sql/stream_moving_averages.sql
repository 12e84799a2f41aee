WITH offered AS (
    SELECT ticker, date_key, close_price, NULL AS line_id FROM ({{price_series}})
    UNION ALL
    SELECT ticker, strftime(trade_date, '%Y%m%d')::INT, close_price, line_id
    FROM ({{closing_quotes}}) JOIN ({{current_keys}}) USING (ticker)
), series AS (
    SELECT DISTINCT ON (ticker, date_key) * FROM offered ORDER BY line_id NULLS FIRST
)
{{moving_averages}}
