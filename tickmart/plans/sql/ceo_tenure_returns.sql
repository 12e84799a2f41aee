WITH versions AS (
    SELECT *, row_number() OVER history AS place, [ceo] IS DISTINCT FROM lag([ceo]) OVER history AS takes_office
    FROM dim_company
    WHERE expiry_date IS NULL OR expiry_date > effective_date
    WINDOW history AS (PARTITION BY ticker ORDER BY effective_date, company_key)
), tenures AS (
    SELECT ticker, tenure_no, ceo, min(effective_date) AS start_date, arg_max_null(expiry_date, place) AS end_date
    FROM (SELECT *, count(*) FILTER (takes_office) OVER (PARTITION BY ticker ORDER BY place) AS tenure_no FROM versions)
    GROUP BY ALL
)
SELECT tenures.*, count(date_key) AS trading_days,
    arg_max(close_price, date_key)::DOUBLE / arg_min(close_price, date_key)::DOUBLE - 1 AS price_return
FROM tenures LEFT JOIN ({{price_series}}) series ON series.ticker = tenures.ticker
    AND full_date >= start_date AND full_date < coalesce(end_date, 'infinity'::DATE)
GROUP BY ALL
