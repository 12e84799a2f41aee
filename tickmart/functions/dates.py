"""Dates, date keys (YYYYMMDD as an integer) and calendar attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.schema import CALENDAR_YEARS

FISCAL_YEAR_START_MONTH = 10


def parse_feed_date(text: str, years: range = CALENDAR_YEARS) -> Column:
    """Parse ``year-month-day`` text, returning null unless it is a valid date within ``years``.

    Leading spaces, missing zero padding and trailing content, such as a time, are accepted.
    """
    year_pattern = "|".join(map(str, years))
    pattern = rf"(?s)^(?: *0*({year_pattern})-0*(\d\d?)-0*(\d\d?)(?!\d))?.*"
    lenient_sql = f"try_cast(nullif(regexp_replace({text}, r'{pattern}', '$1-$2-$3'), '--') AS date)"
    # Fast path: the common zero-padded format does not need the regex.
    has_dashes = f"substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-'"
    is_padded = (
        f"{text} >= '{years.start}' AND {text} < '{years.stop}' AND {has_dashes}"
    )
    return F.expr(
        f"coalesce(CASE WHEN {is_padded} THEN try_cast({text} AS date) END, {lenient_sql})"
    )


def to_date_key(date_col: str) -> Column:
    """Convert a date column to a YYYYMMDD date key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def date_key_from_date(day: date) -> int:
    """Convert a Python date to a YYYYMMDD date key."""
    return day.year * 10000 + day.month * 100 + day.day


def from_date_key(key_col: str = "date_key") -> Column:
    """Convert a YYYYMMDD date key column to a date."""
    return F.expr(
        f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"
    )


def week_of_year(date_col: str) -> Column:
    """Return the week number, counted in seven-day blocks from 1 January. This is not the ISO week."""
    return F.expr(f"int((dayofyear({date_col}) + 6) div 7)")


def fiscal_year(date_col: str, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """Return the fiscal year, labelled by the calendar year in which it ends."""
    return F.expr(f"year(add_months({date_col}, {(13 - start_month) % 12}))")


def fiscal_quarter(date_col: str, start_month: int = FISCAL_YEAR_START_MONTH) -> Column:
    """Return the quarter (1 to 4) of a fiscal year that begins in ``start_month``."""
    return F.expr(f"quarter(add_months({date_col}, {(13 - start_month) % 12}))")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )
