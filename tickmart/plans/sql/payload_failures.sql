WITH payloads AS ({{judged_payloads}})
SELECT fetched_at::DATE AS fetch_date, endpoint, count(*) AS payloads,
    count(*) FILTER (NOT is_good) AS failed,
    count(*) FILTER (body IS NULL OR body = '') AS no_body,
    count(*) FILTER (NOT is_good AND EXISTS (
        FROM payloads retry
        WHERE retry.is_good AND retry.ticker = own.ticker AND retry.endpoint = own.endpoint
            AND epoch_us(retry.fetched_at) - epoch_us(own.fetched_at) BETWEEN 1 AND 300000000)) AS recovered
FROM payloads own
GROUP BY 1, 2
