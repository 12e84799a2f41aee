-- The calendar day that date_text names.
[if(try_cast(part.y AS INT) BETWEEN 2020 AND 2026, try(make_date(part.y::INT, part.m::INT, part.d::INT)), NULL)
    FOR part IN [regexp_extract(date_text, '^ *(\d+)-(\d+)-(\d+)', ['y', 'm', 'd'])]][1]
