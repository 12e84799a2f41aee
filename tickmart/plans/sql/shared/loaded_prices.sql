-- The daily fact table once the price feed is loaded. Used as a table expression, it can stand in for the stored one.
SELECT * FROM main.fact_daily_stock
UNION ALL BY NAME
SELECT line_id - (SELECT min(line_id) FROM price_feed)
    + (SELECT coalesce(max(stock_fact_key), 0) + 1 FROM main.fact_daily_stock) AS stock_fact_key,
    * EXCLUDE (line_id)
FROM (WITH lines AS ({{price_lines}}), stored AS (FROM main.fact_daily_stock) {{added_facts}})
