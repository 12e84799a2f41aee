WITH changes AS (
    SELECT ticker, map_from_entries(list((field_name, new_value))) AS new
    FROM ({{detected_changes}})
    WHERE length(new_value) <= CASE field_name WHEN 'Sector' THEN 50 WHEN 'MarketCapTier' THEN 20 ELSE 100 END
    GROUP BY ticker
)
SELECT company_key AS replaced_key, ticker,
    coalesce(new['CompanyName'], company_name) AS company_name,
    coalesce(new['Sector'], sector) AS sector,
    coalesce(new['Industry'], industry) AS industry,
    coalesce(new['CEO'], ceo) AS ceo,
    founded,
    coalesce(new['Headquarters'], headquarters) AS headquarters,
    employees,
    coalesce(new['MarketCapTier'], market_cap_tier) AS market_cap_tier,
    DATE '2026-08-20' AS effective_date
FROM changes JOIN ({{current_keys}}) USING (ticker) JOIN dim_company base USING (ticker, company_key)
WHERE base.effective_date <= DATE '2026-08-20'
