-- The rows that the price feed adds to the daily fact table.
WITH lines AS ({{price_lines}}), stored AS (FROM fact_daily_stock)
{{added_facts}}
