-- Every company version's key, with the version of its ticker that was valid at the end of 2025.
SELECT own.company_key, valid.company_key AS valid_key, ticker, valid.company_name, valid.sector
FROM dim_company own JOIN (
    SELECT DISTINCT ON (ticker) * FROM dim_company
    WHERE effective_date <= DATE '2025-12-31' AND (expiry_date IS NULL OR expiry_date > DATE '2025-12-31')
    ORDER BY company_key
) valid USING (ticker)
