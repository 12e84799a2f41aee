-- The typed reports of the income payloads.
SELECT payload_id, position, ticker, fiscal_date, amounts[1] AS revenue, amounts[2] AS gross_profit,
    amounts[3] AS operating_income, amounts[4] AS net_income, amounts[5] AS ebitda
FROM (
    SELECT *, [{{lenient_double}} FOR text IN json_extract_string(
        report, ['totalRevenue', 'grossProfit', 'operatingIncome', 'netIncome', 'ebitda'])] AS amounts
    FROM ({{dated_reports}})
    WHERE endpoint = 'income'
)
