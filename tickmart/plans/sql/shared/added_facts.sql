-- The first valid one of `lines` for each day and company that `stored` lacks.
SELECT date_key, company_key, * EXCLUDE (date_key, company_key, received_at, ticker, date_text, is_short, has_numbers)
FROM (SELECT * FROM lines JOIN ({{current_keys}}) USING (ticker)) ANTI JOIN stored USING (date_key, company_key)
WHERE {{is_valid_line}}
QUALIFY line_id = min(line_id) OVER (PARTITION BY date_key, company_key)
