-- The valid lines of the company feed, typed.
SELECT * EXCLUDE (raw_line, field_count) REPLACE (
    try_cast(founded AS INT) AS founded,
    if(employees IN ('', 'Unknown'), 0, try_cast(employees AS INT)) AS employees)
FROM ({{company_lines}})
WHERE field_count >= 9 AND length(ticker) BETWEEN 1 AND 10 AND length(sector) <= 50 AND length(market_cap_tier) <= 20
    AND greatest(length(company_name), length(industry), length(ceo), length(headquarters)) <= 100
    AND list_bool_and([
        text IN ('', 'Unknown') OR trim(text) = 'NULL'
            OR (regexp_full_match(text, {{integer_pattern}}) AND try_cast(text AS INT) IS NOT NULL)
        FOR text IN [founded, employees]])
