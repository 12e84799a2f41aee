SELECT company_key, ticker,
    regexp_replace(company_name, '(?s)^(.{23}).+', '\1..') AS company_label,
    printf('$%.1fB', (COLUMNS('^(revenue|net_income)$')::VARCHAR || 'e-9')::DOUBLE) AS '\1_label',
    printf('%.1f%%', (COLUMNS('^(gross_margin|net_margin|roe|roa)$')::VARCHAR || 'e2')::DOUBLE) AS '\1_label'
FROM ({{newest_statements}})
