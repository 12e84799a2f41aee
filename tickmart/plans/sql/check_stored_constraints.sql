WITH facts AS (
    SELECT 'fact_daily_stock' AS table_name, stock_fact_key AS fact_key, date_key, company_key FROM fact_daily_stock
    UNION ALL SELECT 'fact_financials', financial_key, date_key, company_key FROM fact_financials
    UNION ALL SELECT 'fact_valuation', valuation_key, date_key, company_key FROM fact_valuation
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, fact_key) AS key_copy,
        row_number() OVER (PARTITION BY table_name, date_key, company_key) AS grain_copy
    FROM facts
), calendar AS (
    SELECT strftime(day, '%Y%m%d')::INT
    FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) series(day)
), fact_tables(table_name, key_name) AS (
    VALUES ('fact_daily_stock', 'stock_fact_key'), ('fact_financials', 'financial_key'),
        ('fact_valuation', 'valuation_key')
), results AS (
    SELECT table_name, unnest([
        ('primary_key', key_name, count(*) FILTER (key_copy > 1)),
        ('unique', 'date_key, company_key', count(*) FILTER (grain_copy > 1)),
        ('not_null', key_name, count(key_copy) - count(fact_key)),
        ('not_null', 'date_key', count(key_copy) - count(date_key)),
        ('not_null', 'company_key', count(key_copy) - count(company_key)),
        ('foreign_key', 'date_key', count(key_copy) - count(*) FILTER (date_key IN (FROM calendar))),
        ('foreign_key', 'company_key',
            count(key_copy) - count(*) FILTER (company_key IN (SELECT company_key FROM dim_company)))]) AS result
    FROM fact_tables LEFT JOIN numbered USING (table_name)
    GROUP BY table_name, key_name
    UNION ALL
    SELECT 'dim_company', unnest([
        ('primary_key', 'company_key', count(*) - count(DISTINCT [company_key])),
        ('not_null', 'company_key', count(*) - count(company_key)),
        ('not_null', 'ticker', count(*) - count(ticker)),
        ('not_null', 'effective_date', count(*) - count(effective_date)),
        ('not_null', 'is_current', count(*) - count(is_current)),
        ('length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('length', 'company_name', count(*) FILTER (length(company_name) > 100)),
        ('length', 'sector', count(*) FILTER (length(sector) > 50)),
        ('length', 'industry', count(*) FILTER (length(industry) > 100)),
        ('length', 'ceo', count(*) FILTER (length(ceo) > 100)),
        ('length', 'headquarters', count(*) FILTER (length(headquarters) > 100)),
        ('length', 'market_cap_tier', count(*) FILTER (length(market_cap_tier) > 20))])
    FROM dim_company
)
SELECT table_name, result[1] AS rule, result[2] AS columns, result[3] AS violations FROM results
