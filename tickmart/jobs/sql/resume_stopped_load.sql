SELECT date_key, count(*) AS row_count, count(DISTINCT company_key) AS companies, sum(close_price) AS close_total
FROM (FROM fact_daily_stock UNION ALL BY NAME FROM ({{added_prices}}))
GROUP BY date_key
