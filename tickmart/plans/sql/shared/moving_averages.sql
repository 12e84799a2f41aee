-- The mean of the last 50 and 200 closes of `series`, rounded in whole cents.
SELECT ticker, date_key, close_price,
    if(count(*) OVER fast = 50, ((sum(close_price * 100) OVER fast)::BIGINT + 25) // 50 * 0.01, NULL) AS moving_avg_50,
    if(count(*) OVER slow = 200, ((sum(close_price * 100) OVER slow)::BIGINT + 100) // 200 * 0.01, NULL)
        AS moving_avg_200
FROM series
WINDOW fast AS (PARTITION BY ticker ORDER BY date_key ROWS 49 PRECEDING),
    slow AS (PARTITION BY ticker ORDER BY date_key ROWS 199 PRECEDING)
