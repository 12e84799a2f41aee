WITH market AS (
    SELECT date_key, row_number() OVER (ORDER BY date_key) AS day_no FROM fact_daily_stock GROUP BY date_key
), present AS (
    SELECT DISTINCT ticker, date_key FROM fact_daily_stock JOIN dim_company USING (company_key)
), expected AS (
    SELECT ticker, market.*
    FROM (SELECT ticker, min(date_key) AS first_day FROM present GROUP BY ticker) JOIN market ON date_key > first_day
), absent AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY date_key) AS run
    FROM expected ANTI JOIN present USING (ticker, date_key)
)
SELECT ticker, min(date_key) AS from_date_key, max(date_key) AS to_date_key, count(*) AS missing_days,
    to_date_key = (SELECT max(date_key) FROM market) AS is_stale
FROM absent
GROUP BY ticker, run
