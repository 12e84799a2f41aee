SELECT * EXCLUDE (founded, effective_date, expiry_date, is_current)
FROM dim_company
WHERE is_current AND sector = 'Computing'
