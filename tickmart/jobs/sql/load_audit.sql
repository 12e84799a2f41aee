WITH lines AS (
    SELECT 'price_feed' AS feed, * FROM ({{price_lines}})
    UNION ALL BY NAME SELECT 'financial_feed' AS feed, * FROM ({{financial_lines}})
    UNION ALL BY NAME SELECT 'valuation_feed' AS feed, * FROM ({{valuation_lines}})
), stored AS (
    SELECT 'price_feed' AS feed, date_key, company_key, true AS is_stored FROM fact_daily_stock
    UNION SELECT 'financial_feed', date_key, company_key, true FROM fact_financials
    UNION SELECT 'valuation_feed', date_key, company_key, true FROM fact_valuation
), judged AS (
    SELECT feed, line_id, ticker, date_key,
        CASE WHEN is_short THEN 'short' WHEN company_key IS NULL THEN 'unknown_ticker'
            WHEN date_key IS NULL THEN 'bad_date'
            WHEN NOT has_numbers THEN 'bad_number' WHEN is_stored THEN 'stored' END AS fault
    FROM lines LEFT JOIN ({{current_keys}}) USING (ticker) LEFT JOIN stored USING (feed, date_key, company_key)
), outcomes AS (
    SELECT *, line_id > min(line_id) OVER (PARTITION BY feed, fault, ticker, date_key) AS is_repeat FROM judged
)
SELECT feed, coalesce(fault, if(is_repeat, 'repeat', 'loaded')) AS status, count(*) AS lines,
    min(line_id) AS first_line_id
FROM outcomes
GROUP BY ALL
