(NOT is_short AND date_key IS NOT NULL AND has_numbers)
