-- The financial feed, typed and checked.
WITH split AS (
    SELECT *, {{fields}} AS fields FROM (SELECT *, ',' AS separator, 19 AS width FROM financial_feed)
), typed AS (
    SELECT *,
        [try_cast(text AS DECIMAL(18, 2)) FOR text IN fields] AS amounts,
        [try_cast(text AS DECIMAL(8, 4)) FOR text IN fields] AS ratios,
        {
            revenue: amounts[3], gross_profit: amounts[4], operating_income: amounts[5], net_income: amounts[6],
            eps: try_cast(fields[7] AS DECIMAL(10, 4)), ebitda: amounts[8], total_assets: amounts[9],
            total_liabilities: amounts[10], cash_and_equivalents: amounts[11], total_debt: amounts[12],
            free_cash_flow: amounts[13], rnd_expense: amounts[14], gross_margin: ratios[15],
            operating_margin: ratios[16], net_margin: ratios[17], roe: ratios[18], roa: ratios[19]
        } AS measures
    FROM split
)
SELECT {{line_checks}} FROM typed
