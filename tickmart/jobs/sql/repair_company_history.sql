WITH chosen AS (
    SELECT DISTINCT ON (ticker, effective_date) company_key, ticker, effective_date,
        to_json([company_name, sector, industry, ceo, founded::VARCHAR, headquarters, employees::VARCHAR, market_cap_tier])::VARCHAR AS attributes
    FROM dim_company
    ORDER BY is_current DESC, expiry_date DESC NULLS FIRST, company_key
), changed AS (
    SELECT * FROM chosen QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY ticker ORDER BY effective_date)
), survivors AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY ticker ORDER BY effective_date) AS next_start FROM changed
), endings AS (
    SELECT ticker, bool_or(is_current) AS was_current, max(expiry_date) AS last_expiry FROM dim_company GROUP BY ticker
), heirs AS (
    SELECT stored.company_key, survivors.company_key AS heir FROM dim_company stored ASOF JOIN survivors USING (ticker, effective_date)
)
SELECT company_key, ticker, effective_date, coalesce(next_start, if(was_current, NULL, last_expiry)) AS expiry_date,
    was_current AND next_start IS NULL AS is_current,
    (SELECT count(*) FROM heirs WHERE heir = survivors.company_key) AS versions,
    (SELECT count(DISTINCT date_key) FROM fact_daily_stock JOIN heirs USING (company_key) WHERE heir = survivors.company_key) AS price_rows,
    (SELECT count(DISTINCT date_key) FROM fact_financials JOIN heirs USING (company_key) WHERE heir = survivors.company_key) AS financial_rows,
    (SELECT count(DISTINCT date_key) FROM fact_valuation JOIN heirs USING (company_key) WHERE heir = survivors.company_key) AS valuation_rows
FROM survivors JOIN endings USING (ticker)
