-- The attributes in which a ticker's last complete feed line differs from its current version.
WITH offered AS (
    SELECT * FROM ({{company_lines}}) WHERE field_count >= 9 QUALIFY line_id = max(line_id) OVER (PARTITION BY ticker)
), pairs AS (
    SELECT ticker,
        unnest(['CompanyName', 'Sector', 'Industry', 'CEO', 'Headquarters', 'MarketCapTier']) AS field_name,
        unnest([old.company_name, old.sector, old.industry, old.ceo, old.headquarters, old.market_cap_tier])
            AS old_value,
        unnest([new.company_name, new.sector, new.industry, new.ceo, new.headquarters, new.market_cap_tier])
            AS new_value,
        line_id
    FROM offered new JOIN ({{current_keys}}) USING (ticker) JOIN dim_company old USING (ticker, company_key)
)
SELECT * FROM pairs WHERE new_value NOT IN ('', 'Unknown') AND new_value IS DISTINCT FROM old_value
