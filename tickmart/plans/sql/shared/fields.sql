-- The fields of raw_line. Every second part between quotes is unquoted, and only there a separator counts.
string_split(array_to_string(list_transform(
    string_split(raw_line, '"'),
    lambda part, place: if(place % 2 = 1, replace(part, separator, chr(31)), part)), ''), chr(31))
