"""Tests for report behaviour that the SQL comparison does not cover: sort order, options and scan pruning."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import collect_rows, sample_data_dir, make_table_df
from tickmart.plans import queries, reports
from tickmart.plans.facts import follow_versions
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS

# For each report, the SQL expressions by which its output rows must be sorted in ascending order.
REPORT_SORT_KEYS = {
    queries.market_cap_ranking: ["rank", "ticker"],
    queries.sector_breakdown: ["coalesce(-total_market_cap_t, 1e99)"],
    queries.sector_analysis: ["coalesce(-total_market_cap_t, 1e99)"],
    queries.top_revenue: ["coalesce(-revenue_b, 1e99)", "ticker"],
    queries.latest_financials: ["coalesce(-revenue_b, 1e99)", "ticker"],
    queries.company_market_caps: ["row_no"],
    queries.sector_list: ["sector IS NOT NULL", "sector"],
    queries.ticker_list: ["ticker"],
    queries.company_directory: ["ticker"],
    queries.recent_prices: ["-unix_date(full_date)", "ticker"],
    queries.market_cap_rank_history: ["-unix_date(full_date)", "ranking"],
    queries.sector_quarterly_performance: ["-year", "-quarter"],
    queries.yoy_revenue_growth: ["-year", "coalesce(-yoy_growth_pct, 1e99)"],
}


@pytest.fixture
def companies(spark):
    versions = [
        ("B", "S", True),
        ("A", "T", True),
        ("C", "S", True),
        ("D", "S", False),
        ("D", "S", True),
    ]
    return make_table_df(
        spark,
        DIM_COMPANY,
        [dict(zip(["ticker", "sector", "is_current"], row)) for row in versions],
    )


@pytest.fixture
def prices(spark):
    facts = [
        (20260102, 1, 9),
        (20260102, 2, 9),
        (20260102, 3, 5),
        (20260102, 4, 99),
        (20260101, 3, 1),
    ]
    columns = ["date_key", "company_key", "market_cap"]
    return make_table_df(
        spark, FACT_DAILY_STOCK, [dict(zip(columns, row)) for row in facts]
    )


def make_financials_df(spark, *facts):
    return make_table_df(
        spark,
        FACT_FINANCIALS,
        [dict(zip(["date_key", "company_key", "revenue"], row)) for row in facts],
    )


def test_equal_market_caps_share_rank_and_limit_breaks_ties_by_ticker(
    prices, companies
):
    assert collect_rows(
        reports.market_cap_ranking(prices, companies), "ticker", "rank"
    ) == [("A", 1), ("B", 1), ("C", 3)]
    assert collect_rows(
        reports.market_cap_ranking(prices, companies, limit=1), "ticker"
    ) == [("A",)]


def test_follow_versions_includes_facts_of_expired_versions(prices, companies):
    remapped_df = follow_versions(prices, companies, FACT_DAILY_STOCK)
    assert collect_rows(
        reports.market_cap_ranking(remapped_df, companies, limit=1),
        "company_key",
        "ticker",
    ) == [(5, "D")]


def test_filters_are_optional_and_apply_before_limit(prices, companies):
    assert collect_rows(
        reports.recent_prices(prices, companies, "C", limit=2), "stock_fact_key"
    ) == [(3,), (5,)]
    assert reports.recent_prices(prices, companies, "C' OR ''='").isEmpty()
    assert reports.company_directory(companies).count() == 4
    assert collect_rows(reports.company_directory(companies, "T"), "ticker") == [("A",)]


def test_latest_date_is_global_for_top_revenue_and_per_company_for_latest_financials(
    spark, companies
):
    financials_df = make_financials_df(spark, (20250930, 1, 5), (20251031, 2, 3))
    assert collect_rows(reports.top_revenue(financials_df, companies), "ticker") == [
        ("A",)
    ]
    assert collect_rows(
        reports.latest_financials(financials_df, companies), "ticker"
    ) == [("B",), ("A",)]


def test_yoy_growth_spans_missing_years_and_is_null_after_zero_revenue(
    spark, companies
):
    financials_df = make_financials_df(
        spark,
        (20210331, 4, 100),
        (20230331, 5, 150),
        (20240331, 5, 0),
        (20250331, 5, 10),
    )
    growth = collect_rows(
        reports.yoy_revenue_growth(financials_df, companies), "year", "yoy_growth_pct"
    )
    assert growth == [(2025, None), (2024, Decimal(-100)), (2023, Decimal(50))]


def test_sector_breakdown_prunes_columns_and_pushes_down_date_filter(spark):
    plan = (
        queries.sector_breakdown(spark, sample_data_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(date_key,ScalarSubquery" in plan
    assert (
        "ReadSchema: struct<date_key:int,company_key:bigint,market_cap:decimal(18,2)>"
        in plan
    )
