WITH bases AS MATERIALIZED ({{nightly_bases}}), accepted AS MATERIALIZED ({{nightly_changes}})
SELECT * EXCLUDE (night) FROM ({{nightly_versions}})
