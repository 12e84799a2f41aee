WITH added AS ({{changed_versions}})
SELECT old.* REPLACE (coalesce(start, expiry_date) AS expiry_date, is_current AND start IS NULL AS is_current)
FROM dim_company old
LEFT JOIN (SELECT ticker, min(effective_date) AS start FROM added GROUP BY ticker) changed
    ON changed.ticker = old.ticker AND is_current
UNION ALL
SELECT * FROM added
