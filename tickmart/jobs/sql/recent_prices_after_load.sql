WITH fact_daily_stock AS ({{loaded_prices}})
{{current_price_rows}}
ORDER BY date_key DESC, ticker, company_key
LIMIT 100
