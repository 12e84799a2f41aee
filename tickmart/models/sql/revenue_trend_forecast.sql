WITH points AS (
    SELECT *, ln(revenue) AS size, full_date - max(full_date) OVER (PARTITION BY ticker) AS day
    FROM ({{statement_series}})
    WHERE revenue > 0
)
SELECT ticker, count(*) AS quarters, max(date_key) AS last_date_key, exp(365 * regr_slope(size, day)) AS growth_factor,
    exp(regr_intercept(size, day) + 91 * regr_slope(size, day)) AS forecast_revenue
FROM points
GROUP BY ticker
HAVING count(*) >= 4
