-- The typed reports of the balance payloads.
SELECT payload_id, position, ticker, fiscal_date, amounts[1] AS total_assets, amounts[2] AS total_liabilities,
    coalesce(nullif(amounts[3], 0), amounts[4]) AS cash,
    coalesce(nullif(amounts[5], 0), amounts[6] + amounts[7]) AS total_debt
FROM (
    SELECT *, [{{lenient_double}} FOR text IN json_extract_string(report, [
        'totalAssets', 'totalLiabilities', 'cashAndCashEquivalentsAtCarryingValue', 'cashAndShortTermInvestments',
        'shortLongTermDebtTotal', 'shortTermDebt', 'longTermDebt'])] AS amounts
    FROM ({{dated_reports}})
    WHERE endpoint = 'balance'
)
