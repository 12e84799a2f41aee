-- The share of gains in the last 14 changes of the price series.
WITH changes AS (
    SELECT ticker, date_key,
        ((close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY date_key)) * 100)::BIGINT AS change
    FROM ({{price_series}})
), sums AS (
    SELECT ticker, date_key, count(change) OVER recent AS changes,
        sum(if(change > 0, change, 0)) OVER recent AS gains, sum(abs(change)) OVER recent AS movement
    FROM changes
    WINDOW recent AS (PARTITION BY ticker ORDER BY date_key ROWS 13 PRECEDING)
)
SELECT ticker, date_key,
    CASE WHEN changes < 14 THEN NULL WHEN movement = 0 THEN 50
        ELSE round((100000 * gains // movement)::BIGINT * 0.001, 2) END AS rsi
FROM sums
