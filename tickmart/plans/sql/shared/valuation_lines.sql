-- The valuation feed, typed and checked.
WITH split AS (
    SELECT *, {{fields}} AS fields FROM (SELECT *, chr(9) AS separator, 12 AS width FROM valuation_feed)
), typed AS (
    SELECT *,
        [try_cast(text AS DECIMAL(10, 2)) FOR text IN fields] AS ratios,
        {
            pe_ratio: ratios[3], forward_pe: ratios[4], peg_ratio: try_cast(fields[5] AS DECIMAL(10, 4)),
            price_to_sales: ratios[6], price_to_book: ratios[7], ev_to_ebitda: ratios[8], ev_to_revenue: ratios[9],
            dividend_yield: try_cast(fields[10] AS DECIMAL(8, 4)), beta: try_cast(fields[11] AS DECIMAL(6, 4)),
            short_ratio: try_cast(fields[12] AS DECIMAL(8, 2))
        } AS measures
    FROM split
)
SELECT {{line_checks}} FROM typed
