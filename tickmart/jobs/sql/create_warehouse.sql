WITH entries AS (
    SELECT * FROM starter_rows
    WHERE dimension_name IN ('sector', 'exchange', 'company') AND code != ''
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY dimension_name, code)
)
SELECT dimension_name, row_number() OVER (PARTITION BY dimension_name ORDER BY entry_id) AS surrogate_key, code, title,
    if(dimension_name != 'sector', country, NULL) AS country,
    if(dimension_name = 'exchange', time_zone, NULL) AS time_zone,
    if(dimension_name = 'company', DATE '2025-01-01', NULL) AS effective_date
FROM entries
