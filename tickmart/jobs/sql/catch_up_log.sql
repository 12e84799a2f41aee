WITH {{nightly_loads}}, counted AS (
    SELECT delivered_on, feed, count(*) AS lines, count(*) FILTER (is_added) AS loaded,
        count(*) FILTER (NOT is_short AND NOT is_valid) AS errors
    FROM judged GROUP BY ALL
    UNION ALL
    SELECT received_at::DATE, 'company_feed', count(*), count(bases.line_id),
        count(*) FILTER (field_count >= 9 AND valid.line_id IS NULL)
    FROM company_feed feed JOIN ({{company_lines}}) USING (line_id)
    LEFT JOIN bases ON bases.line_id = feed.line_id LEFT JOIN ({{valid_companies}}) valid ON valid.line_id = feed.line_id
    GROUP BY 1
    UNION ALL
    SELECT received_at::DATE, 'company_changes', count(*), count(DISTINCT accepted.change_id),
        count(DISTINCT sent.change_id) - count(DISTINCT accepted.change_id)
    FROM company_changes sent LEFT JOIN accepted ON accepted.change_id = sent.change_id
    GROUP BY 1
)
SELECT *, lines - loaded - errors AS skipped FROM counted
