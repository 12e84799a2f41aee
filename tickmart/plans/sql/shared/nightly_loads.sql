-- Common table expressions for nightly loads, ending in `judged`: every fact line, and whether it is valid and added.
bases AS MATERIALIZED ({{nightly_bases}}),
accepted AS MATERIALIZED ({{nightly_changes}}),
versions AS MATERIALIZED ({{nightly_versions}}),
keys AS (
    SELECT ticker, known_from AS night, company_key FROM bases WHERE company_key IS NOT NULL
    UNION ALL
    SELECT ticker, night, max(company_key) FROM versions WHERE night IS NOT NULL GROUP BY ticker, night
), lines AS (
    SELECT 'price_feed' AS feed, 'fact_daily_stock' AS fact_table, * FROM ({{price_lines}})
    UNION ALL BY NAME SELECT 'financial_feed' AS feed, 'fact_financials' AS fact_table, * FROM ({{financial_lines}})
    UNION ALL BY NAME SELECT 'valuation_feed' AS feed, 'fact_valuation' AS fact_table, * FROM ({{valuation_lines}})
), stored AS (
    SELECT 'price_feed' AS feed, date_key, company_key, true AS is_stored FROM fact_daily_stock
    UNION SELECT 'financial_feed', date_key, company_key, true FROM fact_financials
    UNION SELECT 'valuation_feed', date_key, company_key, true FROM fact_valuation
), keyed AS (
    SELECT feed, fact_table, line_id, received_at::DATE AS delivered_on, date_key, company_key, is_short,
        company_key IS NOT NULL AND {{is_valid_line}} AS is_valid
    FROM lines ASOF LEFT JOIN keys ON lines.ticker = keys.ticker AND received_at::DATE >= night
), judged AS (
    SELECT *, is_valid AND is_stored IS NULL AND row_number() OVER (
        PARTITION BY feed, date_key, company_key, is_valid ORDER BY delivered_on, line_id) = 1 AS is_added
    FROM keyed LEFT JOIN stored USING (feed, date_key, company_key)
)
