-- The company feed by position.
SELECT line_id, raw_line, fields[1] AS ticker, fields[2] AS company_name, fields[3] AS sector, fields[4] AS industry,
    fields[5] AS ceo, fields[6] AS founded, fields[7] AS headquarters, fields[8] AS employees,
    fields[9] AS market_cap_tier, len(fields) AS field_count
FROM (SELECT *, {{fields}} AS fields FROM (SELECT *, ',' AS separator FROM company_feed))
