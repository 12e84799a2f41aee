"""Sketch estimates stay within their documented error bounds of the exact counts."""

from __future__ import annotations

import pytest

from tests.support import collect_sorted_rows
from tickmart.plans import sketches


@pytest.fixture
def flood(spark):
    """Three days of feed lines with far more tickers than a sketch tracks, a few heavy hitters and some blank tickers."""
    ticker_expr = """CASE WHEN id % 10 < 3 THEN 'HOT' WHEN id % 1000 IN (3, 4) THEN elt(int(id % 2) + 1, '', NULL)
        WHEN id % 50 = 5 THEN 'TWO' WHEN id % 110 = 6 THEN 'UNDER_ONE' ELSE string(id % 70001) END"""
    return spark.range(0, 150_000, 1, 4).selectExpr(
        f"{ticker_expr} AS ticker",
        "string(id % 2) AS trade_date",
        "timestamp_seconds(id div 50000 * 86400) AS received_at",
    )


def test_coverage_is_within_five_percent(flood):
    lines_pdf = flood.where("ticker != ''").toPandas()
    for (day, day_pdf), row in zip(
        lines_pdf.groupby("received_at"),
        collect_sorted_rows(sketches.estimate_feed_coverage(flood)),
        strict=True,
    ):
        cumulative_pdf = lines_pdf[lines_pdf["received_at"] <= day].drop_duplicates(
            ["ticker", "trade_date"]
        )
        assert row[1] == len(day_pdf)
        assert row[2:] == pytest.approx(
            (day_pdf["ticker"].nunique(), len(cumulative_pdf)), rel=0.05
        )


def test_heavy_hitters_include_only_frequent_tickers(flood):
    lines_pdf = (
        flood.where("ticker != ''")
        .selectExpr("ticker", "date(received_at) AS day")
        .toPandas()
    )
    heavy_hitters = collect_sorted_rows(sketches.estimate_heavy_hitters(flood))
    assert [ticker for _, ticker, _, _ in heavy_hitters] == ["HOT", "TWO"] * 3
    for day, ticker, estimate, daily_line_count in heavy_hitters:
        tickers = lines_pdf["ticker"][lines_pdf["day"] == day]
        assert daily_line_count == len(tickers)
        assert abs(estimate - (tickers == ticker).sum()) <= 0.005 * daily_line_count
