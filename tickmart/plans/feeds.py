"""Build and format feed file rows from the symbol universe and its downloaded payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.finance import market_cap_tier, statement_ratios
from tickmart.functions.numbers import is_number, parse_lenient_double
from tickmart.functions.printing import format_fixed_point
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.ordering import number_rows
from tickmart.operators.selection import first_per_key
from tickmart.operators.sizing import repartition_small_input
from tickmart.schema import UNKNOWN, Feed
from tickmart.sources.payloads import (
    balance_sheets,
    parse_company_overviews,
    daily_quotes,
    income_statements,
)

_BALANCE_SHEET_AMOUNTS = ["total_assets", "total_liabilities", "cash", "total_debt"]

# Maps feed fields to source columns where the names differ.
_SOURCE_COLUMNS = {"cash_and_equivalents": "cash"}


def _parse_listed_symbols(universe: DataFrame) -> DataFrame:
    return universe.filter("symbol != ''").select(
        "line_id", "symbol", parse_lenient_double("market_cap").alias("cap")
    )


def _market_cap_desc_order() -> list[Column | str]:
    return [F.desc("cap"), "symbol", "line_id"]


def rank_universe(universe: DataFrame) -> DataFrame:
    """Return ``(rank, symbol, market_cap)`` for every line with a symbol; ranks have no ties or gaps."""
    ranked = number_rows(
        _parse_listed_symbols(universe), _market_cap_desc_order(), "rank"
    )
    return ranked.select(
        "rank", "symbol", format_fixed_point("cap", 0).alias("market_cap")
    )


def find_unparseable_caps(universe: DataFrame) -> DataFrame:
    """Return lines whose market cap is non-empty but not numeric, and so is ranked by a best-effort parse."""
    return universe.filter("symbol != '' AND market_cap != ''").filter(
        ~is_number("market_cap")
    )


def select_top_tickers(universe: DataFrame, top_n: int = 0) -> DataFrame:
    """Return the distinct tickers of the ``top_n`` lines by market cap, or of all lines if ``top_n`` is not positive."""
    lines = _parse_listed_symbols(universe)
    if top_n > 0:
        lines = lines.orderBy(*_market_cap_desc_order()).limit(top_n)
    return lines.selectExpr("symbol AS ticker").distinct()


def filter_top_payloads(
    payloads: DataFrame, universe: DataFrame, top_n: int = 0
) -> DataFrame:
    """Filter payloads to the tickers from ``select_top_tickers``, keeping duplicate downloads."""
    return repartition_small_input(
        skew_aware_join(
            payloads,
            select_top_tickers(universe, top_n),
            ["ticker"],
            "payload_id",
            "left_semi",
        ),
        "payload_id",
    )


def company_rows(payloads: DataFrame) -> DataFrame:
    """Build the company feed, with one row per valid overview.

    The source API provides neither the CEO nor the founding year, and only the country of the headquarters.
    """
    overviews = parse_company_overviews(payloads).withColumn(
        "market_cap_tier", market_cap_tier("market_cap")
    )
    return overviews.selectExpr(
        "payload_id",
        "ticker",
        "company_name",
        "sector",
        "industry",
        f"'{UNKNOWN}' AS ceo",
        f"'{UNKNOWN}' AS founded",
        "country AS headquarters",
        "employees",
        "market_cap_tier",
    )


def price_rows(payloads: DataFrame, days: int | None = None) -> DataFrame:
    """Build the price feed, with one row per quote, optionally limited to the first ``days`` quotes of each payload.

    Quotes have no market cap, so every date of a ticker uses the value from its first valid overview.
    Rows are returned in download order. The join and the sort run before the payload bodies are
    exploded, so they process one row per payload rather than one per quote.
    """
    overviews = parse_company_overviews(payloads).select(
        "ticker", "payload_id", "market_cap"
    )
    market_caps = first_per_key(overviews, ["ticker"], "payload_id").drop("payload_id")
    with_market_cap = skew_aware_join(
        payloads.filter("endpoint = 'daily'"), market_caps, ["ticker"], "payload_id"
    )
    return daily_quotes(
        with_market_cap.orderBy("payload_id"), days, keep=["market_cap"]
    ).selectExpr(
        "* EXCEPT (market_cap, daily_return)",
        "coalesce(market_cap, 0) AS market_cap",
        "daily_return",
    )


def financial_rows(payloads: DataFrame, with_balance: bool = True) -> DataFrame:
    """Build the financial feed: income statements and their ratios, optionally joined to balance sheets.

    Each statement is joined to the first balance sheet with the same ticker and fiscal date. If there is
    none, ``matched`` is false and the balance sheet amounts default to 0.
    """
    statements = income_statements(payloads)
    if with_balance:
        join_keys = ["ticker", "fiscal_date"]
        deduplicated_sheets = first_per_key(
            balance_sheets(payloads), join_keys, "payload_id", "position"
        )
        merged = skew_aware_join(
            statements,
            deduplicated_sheets.select(*join_keys, *_BALANCE_SHEET_AMOUNTS),
            join_keys,
            "payload_id",
        )
    else:
        merged = statements.selectExpr(
            "*", *[f"double(NULL) AS {amount}" for amount in _BALANCE_SHEET_AMOUNTS]
        )
    filled = merged.selectExpr(
        *statements.columns,
        *[f"coalesce({amount}, 0) AS {amount}" for amount in _BALANCE_SHEET_AMOUNTS],
        "total_assets IS NOT NULL AS matched",
    )
    with_ratios = filled.withColumns(statement_ratios()).withColumnRenamed(
        "fiscal_date", "quarter_end"
    )
    return with_ratios.selectExpr("* EXCEPT (matched)", "matched")


def format_feed_fields(
    df: DataFrame, feed: Feed, full_precision: bool = False
) -> DataFrame:
    """Format the feed's fields for file output; fields without a source column default to 0.

    Doubles are formatted to one decimal place, or to the warehouse column's scale with ``full_precision``.
    One decimal place is the established format, but it loses most of the precision of a daily return.
    """
    dtypes, formatted_fields = dict(df.dtypes), {}
    for field in feed.fields:
        source_column = _SOURCE_COLUMNS.get(field, field)
        if source_column not in dtypes:
            formatted_fields[field] = F.lit("0")
        elif dtypes[source_column] == "double":
            formatted_fields[field] = format_fixed_point(
                source_column, feed.target.scale(field) if full_precision else 1
            )
    return df.withColumns(formatted_fields)
