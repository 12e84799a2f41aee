-- The first valid line of each ticker without a current version, under its new key.
SELECT (SELECT coalesce(max(company_key), 0) FROM dim_company) + row_number() OVER (ORDER BY line_id) AS company_key,
    * EXCLUDE (line_id)
FROM (
    SELECT * FROM ({{valid_companies}})
    WHERE ticker NOT IN (SELECT ticker FROM dim_company WHERE is_current)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY ticker)
)
