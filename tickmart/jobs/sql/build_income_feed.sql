WITH statements AS (
    SELECT *,
        [if(regexp_matches(text, '[",\r\n]'), '"' || replace(text, '"', '""') || '"', text)
            FOR text IN [ticker, fiscal_date]] AS texts,
        [if(revenue > 0, amount / revenue, 0) FOR amount IN [gross_profit, operating_income, net_income]] AS margins
    FROM ({{income_statements}})
    WHERE {{is_listed}}
)
SELECT payload_id, position,
    printf('%s,%s,%.1f,%.1f,%.1f,%.1f,0,%.1f,0.0,0.0,0.0,0.0,0,0,%.1f,%.1f,%.1f,0.0,0.0', texts[1], texts[2],
        revenue, gross_profit, operating_income, net_income, ebitda, margins[1], margins[2], margins[3]) AS line
FROM statements
