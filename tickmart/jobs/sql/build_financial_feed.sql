WITH sheets AS (
    SELECT * FROM ({{balance_sheets}})
    QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_date ORDER BY payload_id, position) = 1
), merged AS (
    SELECT income.* RENAME (fiscal_date AS quarter_end),
        coalesce(total_assets, 0) AS total_assets, coalesce(total_liabilities, 0) AS total_liabilities,
        coalesce(cash, 0) AS cash, coalesce(total_debt, 0) AS total_debt, sheets.payload_id AS sheet_id
    FROM ({{income_statements}}) income LEFT JOIN sheets USING (ticker, fiscal_date)
)
SELECT * EXCLUDE (sheet_id),
    if(revenue > 0, gross_profit / revenue, 0) AS gross_margin,
    if(revenue > 0, operating_income / revenue, 0) AS operating_margin,
    if(revenue > 0, net_income / revenue, 0) AS net_margin,
    if(total_assets > total_liabilities, net_income / (total_assets - total_liabilities), 0) AS roe,
    if(total_assets > 0, net_income / total_assets, 0) AS roa,
    sheet_id IS NOT NULL AS "matched"
FROM merged
WHERE {{is_listed}}
