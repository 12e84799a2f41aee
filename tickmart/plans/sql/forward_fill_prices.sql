WITH series AS ({{price_series}}), days AS (
    SELECT ticker, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS day
    FROM series
    GROUP BY ticker
)
SELECT days.ticker, day AS full_date, close_price, day - series.full_date AS days_old
FROM days ASOF JOIN series ON days.ticker = series.ticker AND day >= series.full_date
