"""Helpers for delimited lines and JSON bodies."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Match everything up to the next number or null outside a string, followed by that value.
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UNQUOTED_JSON_VALUE_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dn-]++)*+)(?:({_JSON_NUMBER_PATTERN})|null)(?=\s*[,\]}}])'


def split_fields(
    line: str, separator: str = ",", escaped_quotes: bool = False
) -> Column:
    """Split a line into an array of fields. Fields are not trimmed, and an empty line yields one field.

    A double quote toggles quoting and is dropped; a quoted separator is treated as data. With
    ``escaped_quotes``, a doubled quote inside a quoted field is a literal quote, as in standard CSV.
    """
    sep_pattern = re.escape(separator)
    field_pattern = rf'{sep_pattern}((?:[^"{sep_pattern}]++|"[^"]*+"?)*+)'
    unquote_sql = (
        r"""regexp_replace(field, r'\A"|"(")|"', '$1')"""
        if escaped_quotes
        else """replace(field, '"')"""
    )
    return F.expr(f"""CASE WHEN contains({line}, '"')
            THEN transform(regexp_extract_all(chr({ord(separator)}) || {line}, r'{field_pattern}'), field -> {unquote_sql})
            ELSE split({line}, r'{sep_pattern}') END""")


def trim_field(text: str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.expr(rf"btrim({text}, ' \t\r\n')")


def to_csv_line(fields: Sequence[str]) -> Column:
    """Join string ``fields`` into a CSV line, omitting nulls.

    A field is quoted, with embedded quotes doubled, only if it contains a comma, a quote or a line break.
    """
    needs_quotes = r"""RLIKE r'[",\r\n]'"""
    raw_sql = ", ".join(fields)
    quoted_sql = ", ".join(
        f"""if({field} {needs_quotes}, concat('"', replace({field}, '"', '""'), '"'), {field})"""
        for field in fields
    )
    return F.expr(
        f"if(concat_ws('', {raw_sql}) {needs_quotes}, concat_ws(',', {quoted_sql}), concat_ws(',', {raw_sql}))"
    )


def parse_json_object(body: str, schema_ddl: str, as_text: str = "true") -> Column:
    """Parse a body into a struct with ``schema_ddl``, returning null unless it is exactly one JSON object.

    Spark stops parsing after the first value, so the body is wrapped in an envelope whose last member is
    reached only if the body is complete and has no trailing content. Where the SQL condition ``as_text``
    is true, an extra pass preserves the original text of unquoted numbers and converts JSON null to an empty
    string, so that only a missing key yields null.
    """
    body = f"""if({as_text}, regexp_replace({body}, r'{_UNQUOTED_JSON_VALUE_PATTERN}', '$1"$2"'), {body})"""
    envelope = f"""concat('{{"items":[', {body}, '],"closed":true}}')"""
    parsed = f"from_json({envelope}, 'items array<struct<{schema_ddl}>>, closed boolean', {_STRICT_JSON_OPTIONS})"
    return F.expr(
        f"get(filter(array({parsed}), whole -> whole.closed AND size(whole.items) = 1), 0).items[0]"
    )
