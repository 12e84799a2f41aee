coalesce(nullif(nullif(
    try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) AS DOUBLE),
    'inf'::DOUBLE), '-inf'::DOUBLE), 0)
