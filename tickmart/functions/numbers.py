"""Numeric parsing and exact rounding.

Payloads are parsed leniently: non-numeric values default to 0. Feeds are parsed strictly, so that a
malformed value is rejected rather than stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d++"
_MANTISSA_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_DECIMAL_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?"

# A decimal cast takes time proportional to the exponent and rejects a zero with a large exponent. Long
# exponents are therefore never cast, and values that are zero at any scale are detected by regex.
_CASTABLE_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"(?={_DECIMAL_PATTERN} *\z)(?:[+-]?[0.]++[eE].*|.*[eE]-0*[1-9]\d{{4,}})"
)

# Null marker that feeds use for a missing measure.
NULL_TEXT = "NULL"


def _sql_literal(value: float | None, sql_type: str) -> str:
    return f"cast({'NULL' if value is None else value} AS {sql_type})"


def parse_lenient_double(text: str, default: float | None = 0.0) -> Column:
    """Parse the longest decimal prefix after leading whitespace: ``12est`` is 12 and ``1,204`` is 1.

    Return ``default`` for null, for text without a numeric prefix and for values that overflow a double.
    """
    default_sql = _sql_literal(default, "double")
    parsed_sql = (
        rf"try_cast(regexp_substr({text}, r'^\s*{_DECIMAL_PATTERN}') AS double)"
    )
    # Modulo infinity leaves a finite value unchanged and turns an overflow into NaN.
    return F.expr(
        f"coalesce(nanvl({parsed_sql} % double('inf'), {default_sql}), {default_sql})"
    )


def parse_lenient_long(text: str, default: int | None = 0) -> Column:
    """Parse the leading integer (``12.9`` is 12, ``1e3`` is 1), or return ``default`` if it is missing or overflows."""
    parsed_sql = (
        rf"try_cast(regexp_substr({text}, r'^\s*{_INTEGER_PATTERN}') AS bigint)"
    )
    return F.expr(f"coalesce({parsed_sql}, {_sql_literal(default, 'bigint')})")


def is_number(text: str) -> Column:
    """Check whether the entire text is a single decimal number, ignoring surrounding whitespace."""
    return F.expr(rf"{text} RLIKE r'^\s*{_DECIMAL_PATTERN}\s*\z'")


def is_feed_number(text: str, sql_type: str) -> Column:
    """Check whether a feed field is well formed for ``sql_type``, without checking its range."""
    pattern = _DECIMAL_PATTERN if sql_type.startswith("decimal") else _INTEGER_PATTERN
    return F.expr(rf"{text} RLIKE r'^ *(?:{pattern}|{NULL_TEXT}) *\z'")


def _checked_cast_sql(text: str, sql_type: str) -> str:
    if not sql_type.startswith("decimal"):
        return rf"CASE WHEN {text} RLIKE r'^ *{_INTEGER_PATTERN} *\z' THEN try_cast({text} AS {sql_type}) END"
    return rf"""coalesce(
        CASE WHEN {text} RLIKE r'^ *{_CASTABLE_PATTERN} *\z' THEN try_cast({text} AS {sql_type}) END,
        CASE WHEN {text} RLIKE r'^ *{_ZERO_OR_UNDERFLOW_PATTERN} *\z' THEN cast(0 AS {sql_type}) END)"""


def parse_feed_number(text: str, sql_type: str) -> Column:
    """Parse a feed field as ``sql_type``, rounding half away from zero.

    The result is null if the field is ``NULL``, malformed or out of range.
    """
    return F.expr(_checked_cast_sql(text, sql_type))


def parse_feed_numbers(column_types: Mapping[str, str]) -> dict[str, Column]:
    """Parse all numeric fields of a line, keyed by name. Much faster than ``parse_feed_number`` on each field.

    Nearly all lines contain only digits, decimal points and minus signs, which a plain cast validates
    correctly, so one check per line replaces a regex per field. The full check is wrapped in a lambda to
    exclude it from codegen; otherwise the generated code grows too large for the JVM to compile.
    """
    is_plain = f"NOT concat({', '.join(column_types)}) RLIKE '[^--9]'"
    return {
        column: F.expr(
            f"""coalesce(
                CASE WHEN {is_plain} AND {column} != '' THEN try_cast({column} AS {sql_type}) END,
                transform(array({column}), field -> {_checked_cast_sql("field", sql_type)})[0])"""
        )
        for column, sql_type in column_types.items()
    }


def percent_change(new: str, old: str) -> Column:
    """Return the percent change between two decimals, rounded half away from zero to two places.

    Rounding uses the exact remainder, because decimal division would round twice. The result is
    null when ``old`` is 0.
    """
    numerator = f"(abs({new} - {old}) * 20000 + abs({old}))"
    denominator = f"nullif(abs({old}) * 2, 0)"
    basis_points = f"cast(({numerator} - {numerator} % {denominator}) / {denominator} AS decimal(28,0))"
    return F.expr(
        f"cast({basis_points} * if(({new} > {old}) = ({old} > 0), 0.01, -0.01) AS decimal(28,2))"
    )
