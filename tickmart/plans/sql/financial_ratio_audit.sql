WITH ratios AS (
    SELECT financial_key,
        unnest(['gross_margin', 'operating_margin', 'net_margin', 'roe', 'roa']) AS ratio,
        unnest([gross_margin, operating_margin, net_margin, roe, roa]) AS stated,
        unnest([gross_profit, operating_income, net_income, net_income, net_income]) AS dividend,
        unnest([revenue, revenue, revenue, total_assets::DECIMAL(24, 2) - total_liabilities, total_assets]) AS divisor
    FROM fact_financials
)
SELECT financial_key, ratio, stated, if(divisor > 0, dividend::DOUBLE / divisor, 0) AS computed
FROM ratios
WHERE dividend IS NOT NULL AND divisor IS NOT NULL AND CASE
    WHEN stated IS NULL THEN true
    WHEN divisor > 0 THEN dividend NOT BETWEEN (stated - 0.0001) * divisor AND (stated + 0.0001) * divisor
    ELSE abs(stated) > 0.0001 END
