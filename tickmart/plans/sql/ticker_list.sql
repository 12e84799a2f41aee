SELECT ticker, company_name FROM dim_company WHERE is_current
