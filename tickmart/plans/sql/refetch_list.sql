WITH wanted AS (
    SELECT DISTINCT symbol AS ticker, unnest(['overview', 'daily', 'income', 'balance']) AS endpoint
    FROM ticker_universe
    WHERE symbol != ''
)
SELECT ticker, endpoint, count(payload_id) AS attempts, max(fetched_at) AS last_attempt
FROM wanted LEFT JOIN ({{judged_payloads}}) USING (ticker, endpoint)
GROUP BY ALL
HAVING count(*) FILTER (is_good) = 0
