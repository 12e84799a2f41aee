"""Row-level feed validation: parse each line into typed values and record any rejection reason.

A line's ``status`` is the first of these that applies, or null if the line is valid:

``short``           a field is missing
``empty_ticker``    a company line has no ticker
``too_long``        a company text field exceeds its column's length limit
``unknown_ticker``  a fact's ticker has no current company version
``bad_date``        a fact's date is invalid or outside the calendar range
``bad_number``      a number is malformed or overflows its column type

The delivery date column is preserved if the input has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import parse_feed_date, to_date_key
from tickmart.functions.numbers import NULL_TEXT, parse_feed_number, parse_feed_numbers
from tickmart.functions.text import to_csv_line
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.selection import filter_without_pushdown
from tickmart.operators.sizing import repartition_small_input
from tickmart.plans.star import get_current_keys
from tickmart.schema import (
    CALENDAR_YEARS,
    COMPANY_FEED,
    DELIVERY_DATE_COLUMN,
    DIM_COMPANY,
    PRICE,
    UNKNOWN,
    Feed,
)
from tickmart.sources.feed_files import parse_fields

STATUS_SHORT = "short"

# SQL defaults for the numeric company fields, used when the feed value is empty or unknown.
COMPANY_NUMERIC_DEFAULTS = {"founded": "NULL", "employees": "0"}


def has_missing_fields(feed: Feed) -> str:
    """Return a SQL predicate that matches lines missing any of the feed's fields."""
    return " OR ".join(f"{field} IS NULL" for field in feed.fields)


def is_unknown(field: str) -> str:
    """Return a SQL predicate that matches an empty or unknown company field."""
    return f"{field} IN ('', '{UNKNOWN}')"


def _is_unparseable(field: str) -> str:
    return f"(_{field} IS NULL AND trim({field}) != '{NULL_TEXT}')"


def _reconstruct_raw_line(lines: DataFrame, feed: Feed) -> Column:
    """Return the raw line, rebuilding it from its fields if it was split at ingestion."""
    if "raw_line" in lines.columns:
        return F.col("raw_line")
    surplus_columns = ["surplus"] if "surplus" in lines.columns else []
    return F.concat_ws(",", to_csv_line(feed.fields), *surplus_columns)


def _with_validation_status(
    lines: DataFrame,
    feed: Feed,
    error_conditions: dict[str, str],
    value_exprs: list[str],
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition in error_conditions.items()
    )
    lineage_columns = [
        column
        for column in ("line_id", DELIVERY_DATE_COLUMN)
        if column in lines.columns
    ]
    return (
        lines.selectExpr("*", f"CASE {when_clauses} END AS status")
        .withColumn(
            "raw_line",
            F.when(F.expr("status IS NOT NULL"), _reconstruct_raw_line(lines, feed)),
        )
        .selectExpr(*lineage_columns, "status", "raw_line", *value_exprs)
    )


def validate_company_lines(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``status``, ``raw_line`` (invalid lines only) and the typed company attributes."""
    typed_df = parse_fields(lines, COMPANY_FEED).withColumns(
        {
            f"_{field}": parse_feed_number(field, DIM_COMPANY.types[field])
            for field in COMPANY_NUMERIC_DEFAULTS
        }
    )
    error_conditions = {
        STATUS_SHORT: has_missing_fields(COMPANY_FEED),
        "empty_ticker": "ticker = ''",
        "too_long": " OR ".join(
            f"length({field}) > {limit}"
            for field, limit in DIM_COMPANY.length_limits.items()
        ),
        "bad_number": " OR ".join(
            f"({_is_unparseable(field)} AND NOT {is_unknown(field)})"
            for field in COMPANY_NUMERIC_DEFAULTS
        ),
    }
    numeric_exprs = {
        field: f"if({is_unknown(field)}, {default}, _{field}) AS {field}"
        for field, default in COMPANY_NUMERIC_DEFAULTS.items()
    }
    return _with_validation_status(
        typed_df,
        COMPANY_FEED,
        error_conditions,
        [numeric_exprs.get(field, field) for field in COMPANY_FEED.fields],
    )


def validate_fact_lines(
    lines: DataFrame, feed: Feed, companies: DataFrame, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Return ``line_id``, ``status``, ``raw_line`` (invalid lines only) and the fact keys and measures.

    Each line gets its ticker's current key, regardless of its date. Measures are rounded, never recomputed.
    """
    keyed_lines = skew_aware_join(
        parse_fields(repartition_small_input(lines, "line_id"), feed),
        get_current_keys(companies),
        ["ticker"],
        "line_id",
    )
    return validate_keyed_lines(keyed_lines, feed, years)


def validate_keyed_lines(
    keyed_lines: DataFrame, feed: Feed, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Like ``validate_fact_lines``, for lines that already have split fields and a nullable ``company_key``."""
    table, date_field = feed.target, feed.fields[1]
    parsed_measures = parse_feed_numbers(
        {measure: table.types[measure] for measure in table.measures}
    )
    typed_df = keyed_lines.withColumns(
        {
            "_day": parse_feed_date(date_field, years),
            **{f"_{measure}": value for measure, value in parsed_measures.items()},
        }
    ).withColumn("date_key", to_date_key("_day"))
    error_conditions = {
        STATUS_SHORT: has_missing_fields(feed),
        "unknown_ticker": "company_key IS NULL",
        "bad_date": "_day IS NULL",
        "bad_number": " OR ".join(map(_is_unparseable, table.measures)),
    }
    measure_exprs = [f"_{measure} AS {measure}" for measure in table.measures]
    return _with_validation_status(
        typed_df, feed, error_conditions, ["date_key", "company_key", *measure_exprs]
    )


def parse_closing_quotes(
    price_lines: DataFrame, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Parse the date and close price, keeping lines with a ticker, a valid date and a positive close.

    Live views need only these fields, so the others may be malformed. Also supports streaming DataFrames.
    """
    typed_df = price_lines.filter("ticker != ''").withColumns(
        {
            "trade_date": parse_feed_date("trade_date", years),
            "close_price": parse_feed_number("close_price", PRICE),
        }
    )
    return filter_without_pushdown(
        typed_df, "trade_date IS NOT NULL AND close_price > 0"
    )
