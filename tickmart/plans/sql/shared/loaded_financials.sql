-- The quarterly fact table once the financial feed is loaded, to stand in for the stored one.
SELECT * FROM main.fact_financials
UNION ALL BY NAME
SELECT line_id - (SELECT min(line_id) FROM financial_feed)
    + (SELECT coalesce(max(financial_key), 0) + 1 FROM main.fact_financials) AS financial_key,
    * EXCLUDE (line_id)
FROM (WITH lines AS ({{financial_lines}}), stored AS (FROM main.fact_financials) {{added_facts}})
