WITH lines AS ({{financial_lines}}), stored AS (FROM fact_financials)
SELECT line_id - (SELECT min(line_id) FROM lines)
    + (SELECT coalesce(max(financial_key), 0) + 1 FROM stored) AS financial_key,
    * EXCLUDE (line_id)
FROM ({{added_facts}})
