WITH series AS (
    SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY date_key) AS peak FROM ({{price_series}})
), troughs AS (
    SELECT *, (close_price * 100)::DOUBLE / (peak * 100)::DOUBLE AS kept
    FROM series
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY kept, date_key) = 1
)
SELECT ticker, 1 - kept AS max_drawdown,
    min(series.date_key) FILTER (kept < 1 AND series.close_price = troughs.peak) AS peak_date_key,
    min(troughs.date_key) FILTER (kept < 1) AS trough_date_key,
    min(series.date_key) FILTER (kept < 1 AND series.date_key > troughs.date_key AND series.close_price >= troughs.peak)
        AS recovery_date_key
FROM troughs JOIN series USING (ticker)
GROUP BY ticker, kept
