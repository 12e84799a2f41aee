WITH moves AS (
    SELECT date_key, close_price - lag(close_price) OVER history AS change,
        close_price > max(close_price) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_high
    FROM ({{price_series}})
    WINDOW history AS (PARTITION BY ticker ORDER BY date_key)
)
SELECT date_key, count(*) FILTER (change > 0) AS advancers, count(*) FILTER (change < 0) AS decliners,
    count(*) FILTER (change = 0) AS unchanged, count(*) FILTER (is_high) AS new_highs,
    (sum(advancers - decliners) OVER (ORDER BY date_key))::BIGINT AS advance_decline_line
FROM moves
GROUP BY date_key
