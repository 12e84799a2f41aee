"""Quarterly statement analyses: trailing twelve months (TTM), valuation ratios, fiscal rollups and peer ranks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import fiscal_quarter, fiscal_year, from_date_key
from tickmart.functions.finance import ratio_or_null, ratio_or_zero
from tickmart.operators.joins import join_as_of, join_group_stats
from tickmart.operators.materialize import materialize
from tickmart.operators.ordering import rank_rows
from tickmart.plans.star import (
    TICKER_WINDOW,
    build_trailing_window,
    get_latest_statements,
    get_statement_series,
)
from tickmart.session import run_concurrently

_FLOW_COLUMNS = ["revenue", "net_income", "ebitda"]
VALUATION_INPUT_COLUMNS = [
    *_FLOW_COLUMNS,
    "total_assets",
    "total_liabilities",
    "total_debt",
    "cash_and_equivalents",
]
# Maps each ratio to its (numerator, denominator).
VALUATION_RATIOS = {
    "pe_ratio": ("market_cap", "net_income"),
    "price_to_sales": ("market_cap", "revenue"),
    "price_to_book": ("market_cap", "equity"),
    "ev_to_ebitda": ("market_cap + net_debt", "ebitda"),
    "ev_to_revenue": ("market_cap + net_debt", "revenue"),
}

# Allowed number of days between the end dates of the first and last of four consecutive quarters.
_THREE_QUARTER_DAY_RANGE = "250 AND 300"


def _with_trailing_sums(statements: DataFrame) -> DataFrame:
    """Add ``<flow>_ttm``, the sum of four consecutive quarters; null if a quarter or value is missing."""
    is_consecutive_sql = f"datediff(day, lag(day, 3) OVER ({TICKER_WINDOW})) BETWEEN {_THREE_QUARTER_DAY_RANGE}"
    ttm_exprs = [
        f"""if(is_unbroken AND count({flow}) OVER ({build_trailing_window(4)}) = 4, sum({flow}) OVER ({build_trailing_window(4)}), NULL)
            AS {flow}_ttm"""
        for flow in _FLOW_COLUMNS
    ]
    return (
        statements.withColumn("day", from_date_key())
        .selectExpr("*", f"{is_consecutive_sql} AS is_unbroken")
        .selectExpr(*statements.columns, *ttm_exprs)
    )


def trailing_twelve_months(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute TTM revenue, net income, EBITDA and net margin as of each statement."""
    return (
        _with_trailing_sums(get_statement_series(financials, companies, *_FLOW_COLUMNS))
        .drop(*_FLOW_COLUMNS)
        .withColumn("net_margin_ttm", ratio_or_zero("net_income_ttm", "revenue_ttm"))
    )


def with_valuation_ratios(
    market_caps: DataFrame,
    statements: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add daily valuation ratios to ``market_caps``, using an as-of join to the statements' ``VALUATION_INPUT_COLUMNS``.

    ``repartition_fn`` can shuffle the rows before the ratios are computed: the inputs repeat from day to day and
    compress well, whereas the ratios do not.
    """
    ratio_inputs = _with_trailing_sums(statements).selectExpr(
        "ticker",
        "date_key",
        "date_key AS statement_date_key",
        *[f"double({flow}_ttm) AS {flow}" for flow in _FLOW_COLUMNS],
        "double(total_assets - total_liabilities) AS equity",
        "total_debt - cash_and_equivalents AS net_debt",
    )
    return (
        join_as_of(market_caps, ratio_inputs, "ticker", "date_key")
        .transform(repartition_fn)
        .withColumns(
            {
                name: ratio_or_null(*operands)
                for name, operands in VALUATION_RATIOS.items()
            }
        )
        .select(*market_caps.columns, "statement_date_key", *VALUATION_RATIOS)
    )


def fiscal_rollup(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up revenue and net income by sector, fiscal year and fiscal quarter, with subtotals and a grand total."""
    group_columns = ["sector", "fiscal_year", "fiscal_quarter"]
    return (
        get_statement_series(financials, companies, "sector", "revenue", "net_income")
        .withColumn("day", from_date_key())
        .withColumns(
            {"fiscal_year": fiscal_year("day"), "fiscal_quarter": fiscal_quarter("day")}
        )
        .rollup(*group_columns)
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'quarter', 'year', 'sector', 'total') AS level"
            ),
            F.expr("count(DISTINCT ticker) AS companies"),
            F.expr("count(*) AS statements"),
            F.expr("sum(revenue) AS revenue"),
            F.expr("sum(net_income) AS net_income"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def industry_peer_ranks(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank each company's latest revenue and net margin within its industry.

    The exact median is also derived from the ranks: the k-th smallest margin is the largest one with
    rank <= k. This avoids processing an entire industry in a single task, however large it is.
    """
    latest = get_latest_statements(
        financials, companies, ["revenue", "net_margin"], ["industry"]
    )
    latest = materialize(
        latest.filter("revenue IS NOT NULL AND net_margin IS NOT NULL")
    )
    revenue_ranks, margin_ranks = run_concurrently(
        latest.sparkSession,
        lambda: materialize(
            rank_rows(
                latest,
                "industry",
                "-bigint(revenue * 100)",
                "company_key",
                "revenue_rank",
            )
        ),
        lambda: materialize(
            rank_rows(
                latest,
                "industry",
                "bigint(net_margin * 10000)",
                "company_key",
                "margin_rank",
            )
        ),
    )
    peer_counts = latest.groupBy("industry").agg(F.expr("count(*) AS peers"))
    lower_median_sql, upper_median_sql = (
        f"max(if(margin_rank <= (peers + {offset}) div 2, net_margin, NULL))"
        for offset in (1, 2)
    )
    industry_stats = (
        join_group_stats(
            margin_ranks, peer_counts, ["industry"], spread_by="company_key"
        )
        .groupBy("industry", "peers")
        .agg(
            F.expr(
                f"double({lower_median_sql} + {upper_median_sql}) / 2 AS median_net_margin"
            )
        )
    )
    ranked = revenue_ranks.join(
        margin_ranks.select("company_key", "margin_rank"), "company_key"
    )
    return join_group_stats(
        ranked, industry_stats, ["industry"], spread_by="company_key"
    ).selectExpr(
        "company_key",
        "ticker",
        "industry",
        "peers",
        "revenue_rank",
        "(margin_rank - 1) / greatest(peers - 1, 1) AS margin_percentile",
        "median_net_margin",
    )
