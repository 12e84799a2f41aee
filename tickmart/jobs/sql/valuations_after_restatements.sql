WITH winners AS MATERIALIZED (
    SELECT * EXCLUDE (ticker) FROM ({{financial_lines}}) JOIN ({{current_keys}}) USING (ticker)
    WHERE {{is_valid_line}}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY date_key, company_key)
), merged AS (
    SELECT * FROM main.fact_financials ANTI JOIN winners USING (date_key, company_key)
    UNION ALL BY NAME
    SELECT old.financial_key, winners.* FROM winners LEFT JOIN main.fact_financials old USING (date_key, company_key)
), fact_financials AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY financial_key NULLS LAST, line_id) AS financial_key) FROM merged
)
{{valuation_ratios}}
