"""Tests for loading and maintaining the star schema, using synthetic feeds with some deliberately malformed lines."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest

from tests.support import (
    frame,
    collect_rows,
    sample_data_dir,
    collect_sorted_rows,
    make_table_df,
    read_exported_lines,
)
from tickmart.jobs import etl, load
from tickmart.plans.audits import table_violations
from tickmart.plans.validation import validate_fact_lines
from tickmart.schema import (
    COMPANY_FEED,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FEEDS,
    FINANCIAL_FEED,
    PRICE_FEED,
    REJECTED_LINES,
)
from tickmart.session import changed_settings
from tickmart.sources.dataset import read_tables
from tickmart.sources.feed_files import resolve_latest_version_path
from tickmart.sources.records import FeedError

LOAD_DATE = date(2026, 1, 9)


def lines(spark, *raw_lines):
    return frame(
        spark, "line_id bigint, raw_line string", list(enumerate(raw_lines, start=1))
    )


def quote(ticker, trade_date, close):
    return f"{ticker},{trade_date},1,1,1,{close},1,3e12,0"


def counts(result):
    return result.loaded, result.errors, result.skipped


def read_close_prices(warehouse):
    return collect_sorted_rows(
        warehouse.reopen().read(FACT_DAILY_STOCK),
        "date_key",
        "company_key",
        "double(close_price)",
    )


@pytest.fixture
def stocked(spark, warehouse):
    """A warehouse with three prices for one ticker, which has one expired and two current dimension versions."""
    versions = [
        {"ticker": "A", "effective_date": "2020-01-01", "is_current": flag}
        for flag in (False, True, True)
    ]
    fact_keys = [(20251201, 2), (20260102, 2), (20260105, 1)]
    facts = [
        {"date_key": day, "company_key": key, "close_price": 5}
        for day, key in fact_keys
    ]
    warehouse.append(DIM_COMPANY, make_table_df(spark, DIM_COMPANY, versions))
    warehouse.append(FACT_DAILY_STOCK, make_table_df(spark, FACT_DAILY_STOCK, facts))
    return warehouse


def test_fact_load_counts_every_line_and_is_idempotent(spark, stocked):
    raw_lines = [
        quote("A", "2026-01-05", "1e10"),
        quote("A", "2026-1-5", "7.005"),
        quote("A", "2026-01-05", 8),
        quote("A", "2026-01-02", 9),
        quote("A", "2020-01-02", "NULL") + ",extra",
        quote("a", "2026-02-30", 1),
        quote("A", "2026-02-30", "x"),
        "A,2026-01-06",
    ]
    assert counts(load.load_facts(stocked, PRICE_FEED, lines(spark, *raw_lines))) == (
        2,
        3,
        3,
    )
    assert counts(load.load_facts(stocked, PRICE_FEED, lines(spark, *raw_lines))) == (
        0,
        3,
        5,
    )
    existing = [(20251201, 2, 5), (20260102, 2, 5), (20260105, 1, 5)]
    assert read_close_prices(stocked) == [
        (20200102, 2, None),
        *existing,
        (20260105, 2, 7.01),
    ]
    assert collect_rows(
        stocked.read(FACT_DAILY_STOCK), "count(DISTINCT stock_fact_key)"
    ) == [(5,)]
    reasons = {1: "bad_number", 6: "unknown_ticker", 7: "bad_date", 8: "short"}
    expected = [
        (1, "price_feed", line_id, reason, raw_lines[line_id - 1])
        for line_id, reason in reasons.items()
    ]
    assert collect_sorted_rows(stocked.read(REJECTED_LINES)) == expected


@pytest.mark.parametrize("feed", FACT_FEEDS, ids=lambda feed: feed.name)
def test_validation_codegen_stays_under_jit_method_size_limit(spark, feed):
    lines_df, companies_df = read_tables(
        spark, sample_data_dir("sf0.001"), feed.landing, DIM_COMPANY
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ), redirect_stdout(StringIO()) as stdout:
        validate_fact_lines(lines_df, feed, companies_df).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", stdout.getvalue()))) < 8000
    )


def test_across_versions_deduplicates_against_expired_versions(spark, stocked):
    feed_df = lines(spark, quote("A", "2026-01-05", 7), quote("A", "2026-01-06", 8))
    assert counts(
        load.load_facts(stocked, PRICE_FEED, feed_df, across_versions=True)
    ) == (1, 0, 1)


def test_counts_constraint_violations(spark, stocked):
    keys = [
        (1, 20260102, 2),
        (1, 20260102, 2),
        (2, 20260230, 2),
        (3, 20190102, 9),
        (4, None, 2),
        (5, 202601021, 2),
    ]
    facts_df = make_table_df(
        spark,
        FACT_DAILY_STOCK,
        [dict(zip(FACT_DAILY_STOCK.columns, row)) for row in keys],
    )
    violations_df = table_violations(
        facts_df, FACT_DAILY_STOCK, stocked.read(DIM_COMPANY)
    ).filter("violations > 0")
    assert collect_sorted_rows(violations_df.drop("table_name")) == [
        ("foreign_key", "company_key", 1),
        ("foreign_key", "date_key", 4),
        ("not_null", "date_key", 1),
        ("primary_key", "stock_fact_key", 1),
        ("unique", "date_key, company_key", 1),
    ]


def test_retry_loads_rejected_lines_once_company_and_year_exist(spark, stocked):
    load.load_facts(
        stocked,
        PRICE_FEED,
        lines(spark, quote("N", "2026-02-02", 1), quote("N", "2026-02-03", "x")),
    )
    load.load_facts(stocked, PRICE_FEED, lines(spark, quote("A", "2027-01-04", 2)))
    load.load_companies(
        stocked, lines(spark, "N,New,S,I,C,1990,H,5,T", "short"), LOAD_DATE
    )
    stocked.years = range(2020, 2028)
    assert [counts(load.retry_rejected(stocked, PRICE_FEED)) for _ in range(2)] == [
        (2, 1, 0),
        (0, 1, 0),
    ]
    assert read_close_prices(stocked)[3:] == [(20260202, 4, 1), (20270104, 2, 2)]
    assert collect_rows(
        stocked.read(FACT_DAILY_STOCK), "count(DISTINCT stock_fact_key)"
    ) == [(5,)]
    remaining = collect_sorted_rows(
        stocked.read(REJECTED_LINES), "feed", "line_id", "status"
    )
    assert remaining == [("company_feed", 2, "short"), ("price_feed", 2, "bad_number")]


def test_retry_keeps_duplicate_from_earliest_load(spark, stocked):
    load.load_facts(
        stocked,
        PRICE_FEED,
        lines(spark, "short", "short too", quote("N", "2026-02-02", 111)),
    )
    load.load_facts(stocked, PRICE_FEED, lines(spark, quote("N", "2026-02-02", 222)))
    assert load.retry_rejected(stocked, PRICE_FEED).loaded == 0
    load.load_companies(stocked, lines(spark, "N,New,S,I,C,1990,H,5,T"), LOAD_DATE)
    assert load.retry_rejected(stocked, PRICE_FEED).loaded == 1
    assert read_close_prices(stocked)[3:] == [(20260202, 4, 111)]


def test_batched_load_commits_each_batch_and_is_restartable(spark, stocked):
    feed_df = lines(spark, *[quote("A", f"2026-02-0{i % 3 + 1}", i) for i in range(4)])
    assert (
        next(load.load_facts_in_batches(stocked, PRICE_FEED, feed_df, steps=2)).loaded
        == 2
    )
    assert [
        batch.loaded
        for batch in load.load_facts_in_batches(
            stocked.reopen(), PRICE_FEED, feed_df, steps=2
        )
    ] == [0, 1]
    assert read_close_prices(stocked)[3:] == [
        (20260201, 2, 0),
        (20260202, 2, 1),
        (20260203, 2, 2),
    ]


def test_company_load_is_insert_only(spark, stocked):
    feed_df = lines(
        spark,
        "A,Changed,S,I,C,1990,H,5,T",
        f"Z,{'x' * 101},S,I,C,1990,H,5,T",
        'Z,"Zed, Ltd",S,I,Unknown,Unknown,H,,T',
        "B,Bee,S,I,C,19.5,H,5,T",
        "B,Bee,,I,C, 1990 ,H,NULL,T",
        "Z,Later,S,I,C,1990,H,5,T",
        ",Nameless,S,I,C,1990,H,5,T",
        "",
    )
    assert counts(load.load_companies(stocked, feed_df, LOAD_DATE)) == (2, 3, 3)
    assert load.load_companies(stocked, feed_df, LOAD_DATE).loaded == 0
    inserted_df = stocked.read(DIM_COMPANY).filter("company_name IS NOT NULL")
    assert collect_sorted_rows(
        inserted_df,
        "company_key",
        "company_name",
        "sector",
        "founded",
        "employees",
        "effective_date",
    ) == [
        (4, "Zed, Ltd", "S", None, 0, LOAD_DATE),
        (5, "Bee", "", 1990, None, LOAD_DATE),
    ]
    reasons = [(2, "too_long"), (4, "bad_number"), (7, "empty_ticker"), (8, "short")]
    assert (
        collect_sorted_rows(stocked.read(REJECTED_LINES), "line_id", "status")
        == reasons
    )


def test_etl_fails_on_missing_file_and_completes_on_rerun(spark, warehouse, tmp_path):
    (tmp_path / COMPANY_FEED.file_name).write_text(
        "header\nN,New,Tools,I,C,1990,H,5,T\n"
    )
    (tmp_path / FINANCIAL_FEED.file_name).write_text(
        "header\nN,2025-12-31,2e9" + ",0" * 16
    )
    with pytest.raises(FeedError, match=PRICE_FEED.file_name):
        etl.run_etl(warehouse, str(tmp_path), LOAD_DATE)
    (tmp_path / PRICE_FEED.file_name).write_text(
        f"header\n{quote('N', '2026-01-02', 1)}\n"
    )
    assert [
        result.loaded
        for result in etl.run_etl(warehouse.reopen(), str(tmp_path), LOAD_DATE)
    ] == [0, 0, 1, 1]
    exported_reports = {
        name: read_exported_lines(
            resolve_latest_version_path(spark, f"{warehouse.root}/reports/{name}.csv")
        )[1:]
        for name in etl.build_summary_reports(warehouse)
    }
    assert exported_reports == {
        "market_cap_ranking": ["1,N,New,Tools,3.0,1"],
        "sector_breakdown": ["Tools,1,3.0"],
        "top_revenue": ["1,N,New,2.0,0.0,0.0000,0.0000,0.0000,0.0000"],
    }
