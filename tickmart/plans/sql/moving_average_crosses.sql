WITH gaps AS (
    SELECT *, row_number() OVER history AS place, lead(close_price, 20) OVER history AS later_close,
        4 * sum(close_price) OVER (history ROWS 49 PRECEDING)
            - sum(close_price) OVER (history ROWS 199 PRECEDING) AS gap
    FROM ({{price_series}})
    WINDOW history AS (PARTITION BY ticker ORDER BY date_key)
)
SELECT ticker, date_key, if(gap > 0, 'golden', 'death') AS direction, close_price,
    later_close::DOUBLE / close_price::DOUBLE - 1 AS return_20
FROM gaps
WHERE place >= 200 AND gap != 0
QUALIFY (gap > 0) != lag(gap > 0) OVER (PARTITION BY ticker ORDER BY date_key)
