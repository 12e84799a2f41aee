-- The rows of current company versions on the newest trading day.
SELECT *
FROM fact_daily_stock JOIN dim_company USING (company_key)
WHERE is_current AND date_key = (SELECT max(date_key) FROM fact_daily_stock)
