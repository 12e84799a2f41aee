-- The first four dated reports of each income and balance payload.
WITH bodies AS (
    SELECT payload_id, ticker, endpoint,
        json_extract(if(json_valid(body), body, '{}'), '$.quarterlyReports[*]') AS reports
    FROM api_payloads
    WHERE endpoint IN ('income', 'balance')
), reports AS (
    SELECT payload_id, ticker, endpoint, unnest(reports) AS report, generate_subscripts(reports, 1) AS place FROM bodies
)
SELECT *, report ->> 'fiscalDateEnding' AS fiscal_date,
    row_number() OVER (PARTITION BY payload_id ORDER BY place) AS position
FROM reports
WHERE fiscal_date != ''
QUALIFY position <= 4
