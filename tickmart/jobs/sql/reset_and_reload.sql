WITH companies AS (
    SELECT ticker, row_number() OVER (ORDER BY min(line_id)) AS company_key, arg_min(sector, line_id) AS sector
    FROM ({{valid_companies}})
    GROUP BY ticker
), prices AS (
    SELECT ticker, count(DISTINCT date_key) AS days, min(date_key) AS first_date_key, max(date_key) AS last_date_key
    FROM ({{price_lines}})
    WHERE {{is_valid_line}}
    GROUP BY ticker
), statements AS (
    SELECT ticker, count(DISTINCT date_key) AS days FROM ({{financial_lines}}) WHERE {{is_valid_line}} GROUP BY ticker
)
SELECT companies.*, coalesce(prices.days, 0) AS price_rows, coalesce(statements.days, 0) AS financial_rows,
    0 AS valuation_rows, first_date_key, last_date_key
FROM companies LEFT JOIN prices USING (ticker) LEFT JOIN statements USING (ticker)
