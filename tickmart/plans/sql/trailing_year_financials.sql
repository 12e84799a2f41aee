SELECT ticker, date_key, revenue_ttm, net_income_ttm, ebitda_ttm,
    CASE WHEN revenue_ttm IS NULL OR net_income_ttm IS NULL THEN NULL
        WHEN revenue_ttm > 0 THEN net_income_ttm::DOUBLE / revenue_ttm ELSE 0 END AS net_margin_ttm
FROM ({{trailing_statements}})
