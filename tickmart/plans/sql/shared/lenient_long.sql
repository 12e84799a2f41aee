coalesce(try_cast(regexp_extract(text, '^\s*([+-]?\d+)', 1) AS BIGINT), 0)
