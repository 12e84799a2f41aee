-- The lowest current company key of each ticker.
SELECT ticker, min(company_key) AS company_key FROM dim_company WHERE is_current GROUP BY ticker
