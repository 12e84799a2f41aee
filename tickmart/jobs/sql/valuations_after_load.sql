WITH fact_daily_stock AS MATERIALIZED ({{loaded_prices}}), fact_financials AS MATERIALIZED ({{loaded_financials}})
{{valuation_ratios}}
