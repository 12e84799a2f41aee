WITH tests AS (
    SELECT stock_fact_key, date_key, company_key,
        NOT coalesce(open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0, false) AS missing_price,
        coalesce(volume, 0) <= 0 AS missing_volume,
        coalesce(market_cap, 0) <= 0 AS missing_cap,
        NOT missing_price AND NOT (open_price BETWEEN low_price AND high_price
            AND close_price BETWEEN low_price AND high_price) AS bad_range,
        NOT missing_price AND (daily_return IS NULL OR close_price NOT BETWEEN
            open_price::DECIMAL(24, 2) * (0.9999 + daily_return)
            AND open_price::DECIMAL(24, 2) * (1.0001 + daily_return)) AS bad_return
    FROM fact_daily_stock
)
SELECT stock_fact_key, issue, date_key, company_key
FROM tests UNPIVOT (applies FOR issue IN (missing_price, missing_volume, missing_cap, bad_range, bad_return))
WHERE applies
