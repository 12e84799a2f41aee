WITH places AS (
    SELECT date_key, ticker, dense_rank() OVER (ORDER BY date_key) AS day_no,
        row_number() OVER (PARTITION BY date_key ORDER BY market_cap DESC, ticker) AS position
    FROM ({{cap_series}})
), compared AS (
    SELECT day_no, ticker, position, previous_position
    FROM places FULL JOIN (SELECT day_no + 1 AS day_no, ticker, position AS previous_position FROM places)
        USING (day_no, ticker)
)
SELECT date_key, ticker, if(position <= 50, 'entered', 'left') AS movement, position, previous_position
FROM compared JOIN (SELECT DISTINCT day_no, date_key FROM places) USING (day_no)
WHERE day_no > 1 AND coalesce(position <= 50, false) != coalesce(previous_position <= 50, false)
