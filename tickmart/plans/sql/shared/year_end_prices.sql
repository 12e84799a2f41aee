-- The first stored price row of each ticker and day up to the end of 2025, with the version that was valid then.
SELECT DISTINCT ON (ticker, date_key) *
FROM fact_daily_stock JOIN ({{year_end_versions}}) USING (company_key)
WHERE date_key <= 20251231
ORDER BY stock_fact_key
