"""Test column expressions against hand-calculated values or Python references. Malformed inputs are synthetic."""

from __future__ import annotations

import math
import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tests.support import frame, collect_rows
from tickmart.functions import dates, finance, numbers, printing, text
from tickmart.session import changed_settings

fast_settings = search_settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column, values, sql_type="string"):
    """Evaluate a column expression for each input value, supplied as column ``x``."""
    return [
        row[0]
        for row in frame(spark, f"x {sql_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def assert_column_results(spark, column, expected, sql_type="string"):
    assert dict(zip(expected, evaluate(spark, column, expected, sql_type))) == expected


def test_lenient_double_parses_numeric_prefix(spark):
    expected = {
        "12est": 12,
        "1,204": 1,
        " \t-1.5e3x": -1500,
        ".5": 0.5,
        "5.": 5,
        "1e": 1,
        "1e-999": 0,
    }
    zeros = dict.fromkeys(
        [None, "", "None", "-", ".", "1e999", "-1e999", "nan", "inf", "x1"], 0
    )
    assert_column_results(spark, numbers.parse_lenient_double("x"), expected | zeros)


def test_lenient_double_preserves_negative_zero(spark):
    assert (
        math.copysign(
            1, evaluate(spark, numbers.parse_lenient_double("x"), ["-0.0"])[0]
        )
        == -1
    )


def test_lenient_long_parses_only_sign_and_digits(spark):
    expected = {
        "12.9": 12,
        "1e3": 1,
        " -7": -7,
        "+3": 3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): 0,
        None: 0,
        ".5": 0,
    }
    assert_column_results(spark, numbers.parse_lenient_long("x"), expected)


def test_lenient_parsers_support_null_default(spark):
    assert_column_results(
        spark,
        numbers.parse_lenient_double("x", default=None),
        {"None": None, "1e999": None, "0": 0},
    )
    assert_column_results(
        spark, numbers.parse_lenient_long("x", default=None), {"None": None, "0": 0}
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_feed_decimals_are_rounded_and_validated(spark, ansi):
    valid = {
        " 1.005 ": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        "+.5": "0.5",
        "999.994": "999.99",
    }
    zeros = dict.fromkeys(["0e999", "-0.0e12345", "7e-999999999999"], "0")
    invalid = [
        None,
        "",
        "NULL",
        "999.995",
        "1e999999999",
        "1,5",
        "\t1",
        "1\n",
        "nan",
        "1d",
        "١",
    ]
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = {
            field: Decimal(value) for field, value in (valid | zeros).items()
        } | dict.fromkeys(invalid)
        assert_column_results(
            spark, numbers.parse_feed_number("x", "decimal(5,2)"), expected
        )
        assert_column_results(
            spark, numbers.parse_feed_numbers({"x": "decimal(5,2)"})["x"], expected
        )


@pytest.mark.parametrize("sql_type", ["int", "decimal(4,1)"])
@fast_settings
@given(
    fields=st.lists(
        st.text("-./019", max_size=5) | st.text("+-. e19", max_size=5),
        min_size=150,
        max_size=200,
    )
)
def test_number_parsing_fast_path_matches_full_validation(spark, sql_type, fields):
    fast_path = numbers.parse_feed_numbers({"x": sql_type})["x"]
    full_validation = numbers.parse_feed_number("x", sql_type)
    assert evaluate(spark, fast_path, fields) == evaluate(
        spark, full_validation, fields
    )


def test_feed_integers_reject_decimal_point_and_exponent(spark):
    assert_column_results(
        spark,
        numbers.parse_feed_number("x", "int"),
        {" +7 ": 7, "7.0": None, "1e1": None, "2147483648": None},
    )
    assert_column_results(
        spark,
        numbers.is_feed_number("x", "int"),
        {"2147483648": True, " NULL": True, "7.0": False, "": False},
    )


@fast_settings
@given(
    st.lists(
        st.tuples(*[st.integers(-(10**18), 10**18)] * 2), min_size=50, max_size=100
    )
)
def test_percent_change_rounds_the_exact_value(spark, cent_pairs):
    near_tie = (2 * 10**14 + 10**10 - 1, 2 * 10**14)
    pairs = [
        (Decimal(new) / 100, Decimal(old) / 100)
        for new, old in [*cent_pairs, (20001, 20000), near_tie, (1, 0)]
    ]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        expected = [
            (((new - old) / old * 100).quantize(Decimal("0.01")) if old else None,)
            for new, old in pairs
        ]
    df = frame(spark, "a decimal(28,2), b decimal(28,2)", pairs)
    assert collect_rows(df.select(numbers.percent_change("a", "b"))) == expected


def test_feed_date_accepts_lenient_formats_and_rejects_invalid_dates(spark):
    valid = [
        "2025-01-05",
        "2025-1-5",
        "  2025-01-05",
        "2025-01-05T09:00",
        "2025-1-5\nx",
    ]
    invalid = [
        None,
        "",
        "01/05/2025",
        "2025-02-30",
        "2019-12-31",
        "2027-01-01",
        "2025-01",
        "2025-01-051",
        "\t2025-1-5",
    ]
    assert_column_results(
        spark,
        dates.parse_feed_date("x"),
        dict.fromkeys(valid, date(2025, 1, 5)) | dict.fromkeys(invalid),
    )
    assert_column_results(
        spark,
        dates.parse_feed_date("x", range(2027, 2029)),
        {"2027-01-01": date(2027, 1, 1), "2026-01-01": None},
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.text("01 T", max_size=3), st.text("013 T-", max_size=4)),
        min_size=150,
        max_size=200,
    )
)
def test_feed_date_matches_reference_implementation(spark, month_day_pairs):
    def reference_parse_date(field):
        match = re.match(r"(\d+)-(\d+)-(\d+)", field)
        with suppress(ValueError):
            return match and date(*map(int, match.groups()))

    fields = [f"2026-{month}-{day}" for month, day in month_day_pairs]
    assert evaluate(spark, dates.parse_feed_date("x"), fields) == [
        reference_parse_date(field) for field in fields
    ]


def test_converts_to_and_from_date_keys(spark):
    assert_column_results(
        spark, dates.to_date_key("x"), {date(2024, 2, 29): 20240229}, "date"
    )
    assert_column_results(
        spark, dates.from_date_key("x"), {20251230: date(2025, 12, 30)}, "int"
    )


def test_week_of_year_counts_seven_day_periods_from_january_first(spark):
    expected = {
        date(2025, 1, 7): 1,
        date(2025, 1, 8): 2,
        date(2025, 12, 30): 52,
        date(2025, 12, 31): 53,
    }
    assert_column_results(spark, dates.week_of_year("x"), expected, "date")


def test_fiscal_periods(spark):
    days = [date(2025, 1, 31), date(2025, 4, 1), date(2025, 9, 30), date(2025, 10, 1)]
    assert evaluate(spark, dates.fiscal_year("x"), days, "date") == [
        2025,
        2025,
        2025,
        2026,
    ]
    assert (
        evaluate(spark, dates.fiscal_year("x", start_month=1), days, "date")
        == [2025] * 4
    )
    assert evaluate(spark, dates.fiscal_quarter("x"), days, "date") == [2, 3, 4, 1]
    assert evaluate(spark, dates.fiscal_quarter("x", start_month=7), days, "date") == [
        3,
        4,
        1,
        2,
    ]


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    with changed_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        end_of_day_df = spark.sql("SELECT TIMESTAMP '1970-01-02 23:59:59.9Z' AS x")
        truncated_df = end_of_day_df.withColumns(
            {"day": dates.utc_date("x"), "hour": dates.utc_hour("x")}
        )
        assert collect_rows(truncated_df, "day", "unix_seconds(hour)") == [
            (date(1970, 1, 2), 47 * 3600)
        ]


def reference_split_fields(line, separator):
    parts = line.split('"')
    return "".join(
        part if index % 2 else part.replace(separator, "\0")
        for index, part in enumerate(parts)
    ).split("\0")


@pytest.mark.parametrize("separator", [",", "\t", "|"])
@fast_settings
@given(lines=st.lists(st.text('ab,"\t|\n é', max_size=12), min_size=80, max_size=120))
def test_split_fields_toggles_quoting(spark, separator, lines):
    expected = [reference_split_fields(line, separator) for line in lines]
    assert evaluate(spark, text.split_fields("x", separator), lines) == expected


@fast_settings
@given(
    st.lists(
        st.tuples(*[st.text('a,"\r\n ', max_size=5)] * 2), min_size=80, max_size=120
    )
)
def test_csv_fields_round_trip_with_escaped_quotes(spark, pairs):
    lines_df = frame(spark, "a string, b string", pairs).withColumn(
        "line", text.to_csv_line(["a", "b"])
    )
    fields_df = lines_df.select(text.split_fields("line", escaped_quotes=True))
    assert [tuple(row[0]) for row in fields_df.collect()] == pairs


def test_split_fields_handles_very_long_lines(spark):
    assert [
        len(fields)
        for fields in evaluate(spark, text.split_fields("x"), ['"a"b' * 50_000 + ",c"])
    ] == [2]


def test_json_object_accepts_only_one_well_formed_object(spark):
    malformed = [
        '{"a": "x"',
        '{"a": "x"} y',
        '{"a": "x"},{"a": "y"}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": "x"}]}',
        "",
    ]
    expected = {
        ' {"a": "x\\n", "A": "y"}\n': "x\n",
        '{"A": "y"}': None,
    } | dict.fromkeys(malformed)
    assert_column_results(spark, text.parse_json_object("x", "a string")["a"], expected)


def test_json_values_can_be_parsed_as_raw_text(spark):
    expected = {
        '{"b": "1, \\"n\\": null}", "a": 1e3}': "1e3",
        '{"b": [true, -2], "a": 12345678901.50 }': "12345678901.50",
        '{"a": null}': "",
        '{"a": 01}': None,
        "{}": None,
    }
    assert_column_results(
        spark, text.parse_json_object("x", "a string", as_text=True)["a"], expected
    )


@pytest.mark.parametrize("decimals", [0, 1, 2, 6])
@fast_settings
@given(
    values=st.lists(
        st.floats(allow_nan=False) | st.floats(-1e17, 1e17), min_size=80, max_size=120
    )
)
def test_format_fixed_point_matches_printf(spark, decimals, values):
    values = [
        *values,
        0.25,
        0.35,
        0.05,
        2.5,
        -0.004,
        -0.0,
        1234.5,
        2**50 + 0.25,
        1e23,
        1.7e308,
        math.inf,
    ]
    expected = [f"{value:.{decimals}f}" for value in values]
    assert (
        evaluate(spark, printing.format_fixed_point("x", decimals), values, "double")
        == expected
    )


def test_formats_currency_percent_and_truncated_text(spark):
    assert_column_results(
        spark,
        printing.format_currency("x", "B"),
        {1234.56: "$1234.6B", -0.3: "$-0.3B", None: None},
        "double",
    )
    assert_column_results(
        spark, printing.format_percent("x"), {0.25: "0.2%", None: None}, "double"
    )
    assert_column_results(
        spark,
        printing.truncate_text("x", 2),
        {"😀😀": "😀😀", "😀😀😀": "😀😀..", None: None},
    )


def test_market_cap_tier_lower_bounds_are_inclusive(spark):
    market_caps = [200 * 10**9, 200 * 10**9 - 1, 10**10, 2 * 10**9, 2 * 10**9 - 1, 0]
    tiers = evaluate(spark, finance.market_cap_tier("x"), market_caps, "bigint")
    assert tiers == [
        "Mega Cap",
        "Large Cap",
        "Large Cap",
        "Mid Cap",
        "Small Cap",
        "Small Cap",
    ]


def test_ratios_are_zero_for_non_positive_denominators(spark):
    amount_columns = "revenue gross_profit operating_income net_income total_assets total_liabilities".split()
    rows = [
        (200, 80, 50, 20, 1000, 600),
        (0, 80, 50, 20, 1000, 1000),
        (-1, None, 1, 1, None, 0),
    ]
    statements_df = frame(
        spark, ", ".join(f"{column} int" for column in amount_columns), rows
    )
    ratios_df = statements_df.withColumns(finance.statement_ratios())
    expected = [
        (0.4, 0.25, 0.1, 0.05, 0.02),
        (0, 0, 0, 0, 0.02),
        (None, 0, 0, None, None),
    ]
    assert collect_rows(ratios_df, *finance.STATEMENT_RATIOS) == expected
    assert_column_results(
        spark, finance.open_to_close_return("x", "102"), {100: 0.02, 0: 0, -1: 0}, "int"
    )
