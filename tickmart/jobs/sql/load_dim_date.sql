WITH days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) series(day)
), traded AS (
    SELECT DISTINCT date_key AS day FROM fact_daily_stock
)
SELECT date_key, full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
    monthname(full_date) AS month_name, ceil(dayofyear(full_date) / 7)::INT AS week, dayname(full_date) AS day_of_week,
    isodow(full_date) > 5 AS is_weekend,
    isodow(full_date) <= 5 AND date_key NOT IN (FROM traded)
        AND date_key > ANY (FROM traded) AND date_key < ANY (FROM traded) AS is_holiday,
    year(full_date) + quarter(full_date) // 4 AS fiscal_year,
    [2, 3, 4, 1][quarter(full_date)] AS fiscal_quarter,
    [3, 4, 1, 2][quarter(full_date)] AS legacy_fiscal_quarter
FROM days
