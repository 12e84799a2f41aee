-- The payloads, each with whether it holds what its endpoint should deliver.
SELECT *, payload_id IN (
    SELECT payload_id FROM ({{overviews}})
    UNION SELECT payload_id FROM ({{payload_quotes}})
    UNION SELECT payload_id FROM ({{dated_reports}})
) AS is_good
FROM api_payloads
