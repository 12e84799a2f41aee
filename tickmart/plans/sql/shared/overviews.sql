-- The usable company overviews.
WITH bodies AS (
    SELECT payload_id, ticker, if(json_valid(body), body, '{}') AS body,
        ['Name', 'Sector', 'Industry', 'Exchange', 'Country', 'MarketCapitalization', 'FullTimeEmployees'] AS keys
    FROM api_payloads
    WHERE endpoint = 'overview'
), texts AS (
    SELECT payload_id, ticker, [coalesce(json_extract_string(body, key), '') FOR key IN keys] AS texts
    FROM bodies
    WHERE list_has_any(json_keys(body), keys)
)
SELECT payload_id, ticker, coalesce(nullif(texts[1], ''), ticker) AS company_name, texts[2] AS sector,
    texts[3] AS industry, texts[4] AS exchange, texts[5] AS country, numbers[6] AS market_cap, numbers[7] AS employees
FROM (SELECT *, [{{lenient_long}} FOR text IN texts] AS numbers FROM texts)
