-- The version from which each ticker starts: the stored current one, or the first valid line that was delivered.
SELECT * EXCLUDE (expiry_date, is_current), DATE '-infinity' AS known_from
FROM dim_company SEMI JOIN ({{current_keys}}) USING (company_key)
UNION ALL BY NAME
SELECT valid.*, received_at::DATE AS effective_date, received_at::DATE AS known_from
FROM ({{valid_companies}}) valid JOIN company_feed USING (line_id)
WHERE ticker NOT IN (SELECT ticker FROM dim_company WHERE is_current)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY received_at::DATE, line_id) = 1
