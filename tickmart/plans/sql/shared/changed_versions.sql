-- One version per ticker and day with accepted changes: the base with every value set up to that day.
WITH accepted AS (
    SELECT DISTINCT change_id, base.ticker, field_name, new_value, changed_on, company_key
    FROM company_changes JOIN ({{current_keys}}) USING (ticker) JOIN dim_company base USING (company_key)
    WHERE changed_on >= effective_date
        AND field_name IN ('CompanyName', 'Sector', 'Industry', 'CEO', 'Headquarters', 'MarketCapTier')
        AND coalesce(length(new_value), 0) <= CASE field_name WHEN 'Sector' THEN 50
            WHEN 'MarketCapTier' THEN 20 ELSE 100 END
), days AS (
    SELECT company_key, changed_on AS day, min(change_id) AS first_change FROM accepted GROUP BY ALL
), in_force AS (
    SELECT days.*, field_name, new_value
    FROM days JOIN accepted USING (company_key)
    WHERE changed_on <= day
    QUALIFY row_number() OVER (PARTITION BY company_key, day, field_name ORDER BY changed_on DESC, change_id DESC) = 1
), settings AS (
    SELECT company_key, day, first_change, map_from_entries(list((field_name, [new_value]))) AS new
    FROM in_force
    GROUP BY ALL
)
SELECT (SELECT max(company_key) FROM dim_company) + row_number() OVER (ORDER BY day, first_change) AS company_key,
    ticker,
    coalesce(new['CompanyName'], [company_name])[1] AS company_name,
    coalesce(new['Sector'], [sector])[1] AS sector,
    coalesce(new['Industry'], [industry])[1] AS industry,
    coalesce(new['CEO'], [ceo])[1] AS ceo,
    founded,
    coalesce(new['Headquarters'], [headquarters])[1] AS headquarters,
    employees,
    coalesce(new['MarketCapTier'], [market_cap_tier])[1] AS market_cap_tier,
    day AS effective_date,
    lead(day) OVER history AS expiry_date,
    lead(day) OVER history IS NULL AS is_current
FROM settings JOIN dim_company USING (company_key)
WINDOW history AS (PARTITION BY ticker ORDER BY day)
