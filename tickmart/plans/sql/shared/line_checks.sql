-- From a fact line's fields and its typed measures: its key, and whether it is complete and its numbers fit.
line_id, received_at, fields[1] AS ticker, fields[2] AS date_text, strftime({{feed_date}}, '%Y%m%d')::INT AS date_key,
list_count(fields[:width]) < width AS is_short,
list_bool_and([regexp_full_match(text, {{decimal_pattern}}) FOR text IN fields[3:width]])
    AND len([text FOR text IN fields[3:width] IF trim(text) != 'NULL'])
        = list_count(json_extract_string(to_json(measures), '$.*')) AS has_numbers,
unnest(measures)
