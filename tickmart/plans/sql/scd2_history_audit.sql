WITH versions AS (
    SELECT *, coalesce(expiry_date <= effective_date, false) AS is_empty,
        lag(coalesce(expiry_date, 'infinity'::DATE))
            OVER (PARTITION BY ticker, is_empty ORDER BY effective_date, company_key) AS previous_end
    FROM dim_company
)
SELECT ticker, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (is_empty) AS empty_versions,
    count(*) FILTER (NOT is_empty AND effective_date > previous_end) AS gaps,
    count(*) FILTER (NOT is_empty AND effective_date < previous_end) AS "overlaps",
    current_versions = 1 AND gaps + "overlaps" = 0 AS is_sound
FROM versions
GROUP BY ticker
