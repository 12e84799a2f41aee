"""Base views over the star schema, shared by reports and analyses.

Reports use current company versions. Analyses use tickers across all their versions. The ticker views
have one row per ticker and day, so the calendar bounds the size of any window partitioned by ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.operators.joins import skew_aware_join
from tickmart.operators.selection import first_per_key, last_per_key
from tickmart.operators.sizing import broadcast_if_small

# SQL window clauses partitioned by ticker and ordered by date.
TICKER_WINDOW = "PARTITION BY ticker ORDER BY date_key"
TICKER_CUMULATIVE_WINDOW = f"{TICKER_WINDOW} ROWS UNBOUNDED PRECEDING"


def build_trailing_window(row_count: int) -> str:
    """Return the SQL window clause for a ticker's last ``row_count`` rows, including the current row."""
    return f"{TICKER_WINDOW} ROWS {row_count - 1} PRECEDING"


def get_current_versions(companies: DataFrame, *columns: str) -> DataFrame:
    """Select ``company_key`` and ``columns`` from the current company versions."""
    return companies.filter("is_current").select("company_key", *columns)


def get_current_keys(companies: DataFrame) -> DataFrame:
    """Return the ``(ticker, company_key)`` lookup for new facts, using the lowest key if several are current."""
    return (
        companies.filter("is_current")
        .groupBy("ticker")
        .agg(F.expr("min(company_key) AS company_key"))
    )


def get_current_or_latest_versions(companies: DataFrame) -> DataFrame:
    """Return one version per ticker, flagged as current.

    Uses the version chosen by ``get_current_keys``, or the latest version if none is current.
    """
    order_by = [
        "is_current",
        "if(is_current, -company_key, unix_date(effective_date))",
        "company_key",
    ]
    return last_per_key(companies, ["ticker"], *order_by).withColumn(
        "is_current", F.lit(True)
    )


def apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Filter to rows where ``column`` equals ``value``, or return all rows if ``value`` is None."""
    return df if value is None else df.filter(F.col(column) == value)


def newest_date(facts: DataFrame) -> Column:
    """Return a fact table's maximum date key as a scalar subquery that can be used for scan pruning."""
    return facts.selectExpr("max(date_key)").scalar()


def get_latest_snapshot(facts: DataFrame) -> DataFrame:
    """Return the rows for the table's latest date. Companies that stopped reporting earlier are excluded."""
    return facts.filter(F.col("date_key") == newest_date(facts))


def get_latest_per_version(facts: DataFrame, *measures: str) -> DataFrame:
    """Return ``measures`` from the latest row of each company version, regardless of its age."""
    return last_per_key(
        facts.selectExpr("company_key", "date_key", *measures),
        ["company_key"],
        "date_key",
    ).drop("date_key")


def get_latest_statements(
    financials: DataFrame,
    companies: DataFrame,
    measures: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the ticker, ``attributes`` and latest ``measures`` of each current version that has a statement."""
    versions = get_current_versions(companies, "ticker", *attributes)
    return versions.join(get_latest_per_version(financials, *measures), "company_key")


def with_current_key(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``ticker`` and its ``current_key``, falling back to the fact's own key if no version is current."""
    current_keys = get_current_keys(companies).withColumnRenamed(
        "company_key", "current_key"
    )
    versions = skew_aware_join(
        companies.select("company_key", "ticker"),
        current_keys,
        ["ticker"],
        "company_key",
    )
    versions = versions.selectExpr(
        "company_key", "ticker", "coalesce(current_key, company_key) AS current_key"
    )
    return facts.join(
        broadcast_if_small(versions, as_large_as=companies), "company_key"
    )


def deduplicate_by_ticker_and_day(
    facts: DataFrame, companies: DataFrame, fact_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``ticker``, ``date_key`` and fact or company ``columns``, with one row per ticker and day.

    Reloading a feed after a company change stores the same days under both versions. The row that
    was loaded first, which has the lowest ``fact_key``, is kept.
    """
    joined_df = facts.join(companies, "company_key").selectExpr(
        "ticker", "date_key", fact_key, *columns
    )
    return first_per_key(joined_df, ["ticker", "date_key"], fact_key).drop(fact_key)


def price_series(prices: DataFrame, companies: DataFrame, *columns: str) -> DataFrame:
    """Return each ticker's daily rows with a positive ``close_price``, plus any extra ``columns``."""
    return deduplicate_by_ticker_and_day(
        prices.filter("close_price > 0"),
        companies,
        "stock_fact_key",
        ["close_price", *columns],
    )


def get_market_cap_series(
    prices: DataFrame, companies: DataFrame, *columns: str
) -> DataFrame:
    """Return each ticker's daily rows with a positive ``market_cap``, plus any extra ``columns``."""
    return deduplicate_by_ticker_and_day(
        prices.filter("market_cap > 0"),
        companies,
        "stock_fact_key",
        ["market_cap", *columns],
    )


def get_statement_series(
    financials: DataFrame, companies: DataFrame, *columns: str
) -> DataFrame:
    """Return each ticker's quarterly statements with the given ``columns``."""
    return deduplicate_by_ticker_and_day(
        financials, companies, "financial_key", columns
    )


def with_returns(series: DataFrame) -> DataFrame:
    """Add ``close_return``, the return since the previous close, which is null on a ticker's first row.

    If the series has ``market_cap``, also add ``weight``, the market cap on the ticker's previous row.
    """
    derived_exprs = [
        f"double(close_price) / double(lag(close_price) OVER ({TICKER_WINDOW})) - 1 AS close_return"
    ]
    if "market_cap" in series.columns:
        derived_exprs.append(
            f"double(lag(market_cap) OVER ({TICKER_WINDOW})) AS weight"
        )
    return series.selectExpr("*", *derived_exprs)
