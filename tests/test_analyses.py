"""Test the analyses on small inputs against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.awkward import write_dataset
from tests.support import frame, collect_rows, collect_sorted_rows, make_table_df
from tickmart.plans import backtest, indicators, market, queries
from tickmart.plans.star import price_series
from tickmart.schema import (
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FINANCIALS,
    FACT_VALUATION,
    PRICE,
)

DAY_OF_MONTH_SQL = "date_key % 100"


def make_price_series(spark, **closes_by_ticker):
    rows = [
        (ticker, 20260101 + day, Decimal(close))
        for ticker, closes in closes_by_ticker.items()
        for day, close in enumerate(closes)
    ]
    return frame(spark, f"ticker string, date_key int, close_price {PRICE}", rows)


def companies(spark, tickers, **common_values):
    return make_table_df(
        spark, DIM_COMPANY, [{"ticker": ticker, **common_values} for ticker in tickers]
    )


def make_facts_df(spark, measure, values_by_date, table=FACT_DAILY_STOCK):
    """Build a fact DataFrame from one list of values per date key. Company keys count from 1; None omits the row."""
    rows = [
        {"date_key": date_key, "company_key": company_key, measure: value}
        for date_key, values in values_by_date.items()
        for company_key, value in enumerate(values, start=1)
        if value is not None
    ]
    return make_table_df(spark, table, rows)


def test_moving_averages_count_rows_across_versions_and_round_half_up(spark):
    closes = {
        20260101: [1.00],
        20260102: [1.01, 9],
        20260105: [0],
        20260120: [None, 2.00],
        20260121: [None, 4.00],
    }
    prices_df = price_series(
        make_facts_df(spark, "close_price", closes), companies(spark, "AA")
    )
    averages_df = indicators.with_moving_averages(prices_df, (2, 3))
    expected = [(1, None, None), (2, 1.01, None), (20, 1.51, 1.34), (21, 3.00, 2.34)]
    assert (
        collect_sorted_rows(
            averages_df,
            DAY_OF_MONTH_SQL,
            "double(moving_avg_2)",
            "double(moving_avg_3)",
        )
        == expected
    )


def test_rsi(spark):
    # The daily price changes are +2, -1, 0, 0 and +3.
    rsi_df = indicators.with_rsi(
        make_price_series(spark, A=[10, 12, 11, 11, 11, 14]), length=2
    )
    assert collect_sorted_rows(rsi_df, DAY_OF_MONTH_SQL, "double(rsi)") == [
        (1, None),
        (2, None),
        (3, 66.67),
        (4, 0),
        (5, 50),
        (6, 100),
    ]


def test_macd(spark):
    # The smoothing factor is 0.5 for the fast EMA and the signal line, and 0.25 for the slow EMA.
    macd_df = indicators.macd(
        make_price_series(spark, A=[8, 16, 4], B=[5]), fast=3, slow=7, signal=3
    )
    assert [row[2:] for row in collect_sorted_rows(macd_df)] == [
        (8, 8, 0, 0),
        (12, 10, 2, 1),
        (8, 8.5, -0.5, 0.25),
        (5, 5, 0, 0),
    ]


def test_max_drawdown_with_peak_trough_and_recovery_dates(spark):
    drawdowns_df = indicators.max_drawdown(
        make_price_series(
            spark, A=[10, 9, 20, 20, 5, 5, 19, 20, 30], B=[4, 2, 3], C=[1, 1, 2]
        )
    )
    assert sorted(collect_rows(drawdowns_df)) == [
        ("A", 0.75, 20260103, 20260105, 20260108),
        ("B", 0.5, 20260101, 20260102, None),
        ("C", 0, None, None, None),
    ]


def test_capping_one_weight_can_push_another_over_the_limit(spark):
    # A is capped at 0.3. B would then get 0.7 * 20 / 40, so it is capped too, and 0.4 is left for C and D.
    market_caps_df = make_facts_df(
        spark, "market_cap", {20260101: [60, 20, 12, 8], 20260102: [90, 10]}
    )
    weights_df = market.capped_index_weights(
        market_caps_df, companies(spark, "ABCD"), limit=0.3
    )
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            weights_df, DAY_OF_MONTH_SQL, "ticker", "raw_weight", "round(weight, 9)"
        )
    ]
    assert actual == [
        (0.6, 0.3),
        (0.2, 0.3),
        (0.12, 0.24),
        (0.08, 0.16),
        (0.9, 0.5),
        (0.1, 0.5),
    ]


def test_top_rank_turnover_reports_entries_and_exits(spark):
    # The rankings are ABCD, then DACB (A wins the tie-break with C), then CBA without D.
    market_caps_df = make_facts_df(
        spark,
        "market_cap",
        {20260101: [9, 8, 7, 6], 20260105: [5, 1, 5, 6], 20260106: [1, 2, 3, 0]},
    )
    turnover_df = market.top_rank_turnover(
        market_caps_df, companies(spark, "ABCD"), top=2
    )
    assert collect_sorted_rows(
        turnover_df,
        DAY_OF_MONTH_SQL,
        "ticker",
        "movement",
        "position",
        "previous_position",
    ) == [
        (5, "B", "left", 4, 2),
        (5, "D", "entered", 1, 4),
        (6, "A", "left", 3, 2),
        (6, "B", "entered", 2, 4),
        (6, "C", "entered", 1, 3),
        (6, "D", "left", None, 1),
    ]


def test_issuer_with_tickers_in_two_sectors_is_counted_once(spark):
    listings = [
        ("A", "Acme", "Tools"),
        ("A.B", "Acme", "Toys"),
        ("C", "Crown", "Tools"),
        ("C.B", "Crown", "Hats"),
    ]
    versions = [
        dict(zip(["ticker", "company_name", "sector"], row), is_current=True)
        for row in listings
    ]
    market_caps_df = make_facts_df(
        spark, "market_cap", {20260101: [4e12, 5e12, 2e12, 1e12]}
    )
    totals_df = market.issuer_sector_caps(
        market_caps_df, make_table_df(spark, DIM_COMPANY, versions)
    )
    assert sorted(collect_rows(totals_df)) == [
        ("Hats", 0, None, 1),
        ("Tools", 1, 2, 6),
        ("Toys", 1, 5, 5),
    ]


def test_latest_financials_include_ticker_without_current_version(spark, tmp_path):
    versions = [
        ("A", "2024-01-01", False),
        ("A", "2020-01-01", False),
        ("B", "2020-01-01", True),
        ("B", "2025-01-01", False),
    ]
    statements = [(2, 20260331, 3e9), (1, 20251231, 2e9), (4, 20250630, 7e9)]
    tables = {
        DIM_COMPANY: [
            dict(zip(["ticker", "effective_date", "is_current"], row))
            for row in versions
        ],
        FACT_FINANCIALS: [
            dict(zip(["company_key", "date_key", "revenue"], row)) for row in statements
        ],
    }
    latest_df = queries.latest_financials_across_versions(
        spark, write_dataset(tmp_path, tables)
    )
    assert collect_rows(latest_df, "ticker", "company_key", "revenue_b") == [
        ("B", 3, 7),
        ("A", 1, 3),
    ]


def test_backtest_forms_portfolios_from_previous_month_valuations(spark):
    closes = {
        20260105: [99, 99, 99],
        20260130: [10, 10, 10],
        20260227: [15, None, 8],
        20260331: [30, 1, 4],
    }
    pe_ratios = {20260131: [5, 6, 7], 20260228: [9, 1, 2], 20260331: [1, 1, 1]}
    valuations_df = make_facts_df(spark, "pe_ratio", pe_ratios, FACT_VALUATION)
    prices_df = make_facts_df(spark, "close_price", closes)
    actual = collect_sorted_rows(
        backtest.valuation_backtest(
            valuations_df, prices_df, companies(spark, "ABC"), portfolios=2
        )
    )
    expected = [
        (202602, 1, 2, 0.25, 0.15, 1.25),
        (202602, 2, 1, -0.2, -0.3, 0.8),
        (202603, 1, 1, -0.5, -0.75, 0.625),
        (202603, 2, 1, 1.0, 0.75, 1.6),
    ]
    assert actual == [pytest.approx(row) for row in expected]
