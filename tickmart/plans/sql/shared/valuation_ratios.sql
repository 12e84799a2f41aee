-- Each day's cap over the figures of the latest statement by then.
SELECT caps.ticker, caps.date_key, statements.date_key AS statement_date_key,
    if(net_income_ttm > 0, market_cap::DOUBLE / net_income_ttm, NULL) AS pe_ratio,
    if(revenue_ttm > 0, market_cap::DOUBLE / revenue_ttm, NULL) AS price_to_sales,
    if(total_assets > total_liabilities, market_cap::DOUBLE / (total_assets - total_liabilities), NULL)
        AS price_to_book,
    if(ebitda_ttm > 0, (market_cap + total_debt - cash_and_equivalents)::DOUBLE / ebitda_ttm, NULL) AS ev_to_ebitda,
    if(revenue_ttm > 0, (market_cap + total_debt - cash_and_equivalents)::DOUBLE / revenue_ttm, NULL) AS ev_to_revenue
FROM ({{cap_series}}) caps
ASOF LEFT JOIN ({{trailing_statements}}) statements
    ON caps.ticker = statements.ticker AND caps.date_key >= statements.date_key
