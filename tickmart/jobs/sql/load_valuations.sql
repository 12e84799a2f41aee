WITH lines AS ({{valuation_lines}}), stored AS (FROM fact_valuation)
SELECT line_id - (SELECT min(line_id) FROM lines)
    + (SELECT coalesce(max(valuation_key), 0) + 1 FROM stored) AS valuation_key,
    * EXCLUDE (line_id)
FROM ({{added_facts}})
