WITH periods AS (
    SELECT *, unnest(['week', 'month']) AS grain,
        unnest([(dayofyear(full_date) - 1) // 7 + 1, month(full_date)]) AS period
    FROM ({{price_series}})
)
SELECT ticker, grain, year(full_date) AS year, period,
    arg_min(open_price, date_key) FILTER (open_price > 0) AS open_price,
    max(high_price) FILTER (high_price > 0) AS high_price,
    min(low_price) FILTER (low_price > 0) AS low_price,
    arg_max(close_price, date_key) AS close_price,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS trading_days
FROM periods
GROUP BY ALL
