WITH lines AS (
    SELECT *, NOT is_short AND ticker IN (SELECT ticker FROM dim_company WHERE is_current) AS is_known
    FROM ({{price_lines}})
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS lines,
    count(*) FILTER (is_short) AS short_lines,
    count(*) FILTER (NOT is_short AND NOT is_known) AS unknown_tickers,
    count(*) FILTER (is_known AND date_key IS NULL) AS bad_dates,
    count(*) FILTER (is_known AND date_key < strftime(received_at, '%Y%m%d')::INT) AS late_lines
FROM lines
GROUP BY hour_start
