-- The changes that nightly loads accept on top of `bases`: sound ones that no earlier night has overtaken.
WITH sound AS (
    SELECT DISTINCT change_id, ticker, field_name, new_value, changed_on, received_at::DATE AS night
    FROM company_changes JOIN bases USING (ticker)
    WHERE received_at::DATE >= known_from AND changed_on >= effective_date
        AND field_name IN ('CompanyName', 'Sector', 'Industry', 'CEO', 'Headquarters', 'MarketCapTier')
        AND coalesce(length(new_value), 0) <= CASE field_name WHEN 'Sector' THEN 50
            WHEN 'MarketCapTier' THEN 20 ELSE 100 END
)
SELECT * FROM sound own
WHERE NOT EXISTS (FROM sound WHERE ticker = own.ticker AND night < own.night AND changed_on > own.changed_on)
