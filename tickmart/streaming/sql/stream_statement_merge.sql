WITH income AS (
    SELECT DISTINCT ON (ticker, fiscal_date) * FROM ({{income_statements}}) ORDER BY payload_id, position
), balance AS (
    SELECT DISTINCT ON (ticker, fiscal_date) * FROM ({{balance_sheets}}) ORDER BY payload_id, position
)
SELECT ticker, fiscal_date AS quarter_end, income.payload_id AS income_payload_id,
    balance.payload_id AS balance_payload_id, revenue, net_income, total_assets, total_liabilities,
    if(total_assets > total_liabilities, net_income / (total_assets - total_liabilities), 0) AS roe,
    if(total_assets > 0, net_income / total_assets, 0) AS roa
FROM income JOIN balance USING (ticker, fiscal_date)
