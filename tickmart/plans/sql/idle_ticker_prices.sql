{{current_price_rows}}
    AND ticker = (SELECT ticker FROM ({{current_price_rows}}) GROUP BY ticker ORDER BY max(full_date), ticker LIMIT 1)
ORDER BY date_key DESC, company_key
LIMIT 100
