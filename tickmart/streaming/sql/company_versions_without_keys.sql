-- The versions that the stream of changes adds. Their keys depend on the batches, so they are left out.
SELECT * EXCLUDE (company_key) FROM ({{changed_versions}})
