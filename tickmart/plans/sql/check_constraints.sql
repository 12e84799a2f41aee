WITH fields AS (
    SELECT 'company_feed' AS feed, line_id, column_name, text
    FROM ({{company_lines}}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        ticker, company_name, sector, industry, ceo, founded, headquarters, employees, market_cap_tier))
    UNION ALL
    SELECT 'price_feed', line_id, column_name, text
    FROM price_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        ticker, trade_date, open_price, high_price, low_price, close_price, volume, market_cap, daily_return))
), present AS (
    SELECT *, text AS date_text,
        CASE WHEN column_name IN ('company_name', 'industry', 'ceo', 'headquarters') THEN 100
            ELSE MAP {'ticker': 10, 'sector': 50, 'market_cap_tier': 20}[column_name] END AS longest,
        CASE WHEN column_name IN ('founded', 'employees') AND text IN ('', 'Unknown') THEN NULL
            WHEN column_name IN ('founded', 'employees', 'volume') THEN regexp_full_match(text, {{integer_pattern}})
            WHEN column_name SIMILAR TO '.*_price|market_cap|daily_return'
                THEN regexp_full_match(text, {{decimal_pattern}})
        END AS is_number,
        CASE WHEN column_name IN ('founded', 'employees') THEN try_cast(text AS INT) IS NOT NULL
            WHEN column_name = 'volume' THEN try_cast(text AS BIGINT) IS NOT NULL
            WHEN column_name = 'market_cap' THEN try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
            WHEN column_name = 'daily_return' THEN try_cast(text AS DECIMAL(8, 6)) IS NOT NULL
            ELSE try_cast(text AS DECIMAL(12, 2)) IS NOT NULL END AS fits
    FROM fields
    WHERE text != '' OR (text = '' AND column_name != 'ticker')
), violations AS (
    SELECT feed, column_name, 'missing' AS rule, line_id
    FROM fields ANTI JOIN present USING (feed, line_id, column_name)
    UNION ALL SELECT feed, column_name, 'too_long', line_id FROM present WHERE length(text) > longest
    UNION ALL SELECT feed, column_name, 'malformed', line_id FROM present WHERE NOT is_number
    UNION ALL SELECT feed, column_name, 'overflow', line_id FROM present
        WHERE is_number AND NOT fits AND trim(text) != 'NULL'
    UNION ALL SELECT feed, column_name, 'foreign_key', line_id FROM present
        WHERE feed = 'price_feed' AND column_name = 'ticker' AND text NOT IN (SELECT ticker FROM ({{current_keys}}))
    UNION ALL SELECT feed, column_name, 'foreign_key', line_id FROM present
        WHERE column_name = 'trade_date' AND {{feed_date}} IS NULL
    UNION ALL SELECT 'price_feed', 'trade_date', 'duplicate_key', line_id FROM ({{price_lines}})
        WHERE ticker != '' AND date_key IS NOT NULL
        QUALIFY line_id > min(line_id) OVER (PARTITION BY ticker, date_key)
)
SELECT feed, column_name, rule, count(*) AS violations, min(line_id) AS first_line_id FROM violations GROUP BY ALL
