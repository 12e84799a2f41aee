"""As-of reports use the company versions effective on the given date and list only the partitions they need."""

from __future__ import annotations

import random
from datetime import date
from functools import partial

import pytest

from tests.support import (
    frame,
    listed_partitions,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
)
from tickmart import cli
from tickmart.operators.joins import union_all
from tickmart.operators.recency import Stretch, disjoint_slices_until
from tickmart.plans import queries
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS
from tickmart.sources.warehouse import Warehouse

# (ticker, sector, effective date, expiry date), in company key order.
VERSIONS = [
    ("MOVED", "Ores", "2020-01-01", "2025-04-01"),
    ("MOVED", "Chips", "2025-04-01", None),
    ("GONE", "Ores", "2020-01-01", "2025-05-01"),
    ("NEW", "Chips", "2025-05-01", None),
]
# (company key, date key, market cap in trillions), in load order. The fifth row is a reloaded duplicate.
PRICES = [
    (1, 20250131, 1),
    (1, 20250228, 2),
    (3, 20250228, 10),
    (4, 20250228, 100),
    (2, 20250228, 3),
    (2, 20250303, 4),
    (2, 20250401, 5),
    (3, 20250401, 20),
    (4, 20250502, 200),
]


def prices(spark, rows, first_key=1):
    facts = [
        {
            "stock_fact_key": fact_key,
            "company_key": company_key,
            "date_key": date_key,
            "market_cap": cap * 10**12,
        }
        for fact_key, (company_key, date_key, cap) in enumerate(rows, first_key)
    ]
    return make_table_df(spark, FACT_DAILY_STOCK, facts)


def make_populated_warehouse(spark, root):
    warehouse = Warehouse(spark, str(root))
    versions = [
        {
            "ticker": ticker,
            "sector": sector,
            "effective_date": start,
            "expiry_date": end,
            "is_current": end is None,
        }
        for ticker, sector, start, end in VERSIONS
    ]
    statements = [
        {"company_key": company_key, "date_key": date_key, "revenue": revenue_b * 10**9}
        for company_key, date_key, revenue_b in [
            (1, 20241231, 1),
            (2, 20250331, 2),
            (2, 20250630, 3),
            (3, 20240930, 4),
        ]
    ]
    warehouse.append(DIM_COMPANY, make_table_df(spark, DIM_COMPANY, versions))
    warehouse.append(FACT_DAILY_STOCK, prices(spark, PRICES))
    warehouse.append(FACT_FINANCIALS, make_table_df(spark, FACT_FINANCIALS, statements))
    return warehouse


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return make_populated_warehouse(spark, tmp_path_factory.mktemp("market"))


@pytest.mark.parametrize(
    ("day", "opened", "expected"),
    [
        (date(2025, 3, 2), {202502, 202503}, [("Ores", 2, 12)]),
        (date(2025, 3, 31), {202503}, [("Ores", 1, 4)]),
        (date(2025, 4, 1), {202504}, [("Ores", 1, 20), ("Chips", 1, 5)]),
        (date(2030, 1, 1), {202505}, [("Chips", 1, 200)]),
        (date(2019, 1, 1), {202501}, []),
    ],
)
def test_sector_breakdown_uses_sectors_and_latest_market_caps_as_of_date(
    spark, market, day, opened, expected
):
    with listed_partitions(FACT_DAILY_STOCK) as partitions:
        assert (
            collect_rows(queries.sector_breakdown_as_of(spark, market.root, day))
            == expected
        )
    assert partitions == opened


@pytest.mark.parametrize(
    ("words", "columns", "opened", "expected"),
    [
        (
            "recent_prices --ticker MOVED --limit 2",
            ["market_cap_b"],
            {202502, 202503},
            [(2000,), (4000,)],
        ),
        ("market_cap_ranking", ["company_key", "market_cap_t"], {202503}, [(1, 4)]),
        (
            "latest_financials",
            ["company_key", "revenue_b"],
            {202409, 202412, 202503},
            [(1, 2), (3, 4)],
        ),
        ("company_directory --sector Ores", ["ticker"], set(), [("GONE",), ("MOVED",)]),
    ],
)
def test_cli_reports_support_as_of_date(
    spark, market, tmp_path, words, columns, opened, expected
):
    argv = [
        "report",
        *words.split(),
        "-w",
        market.root,
        "--as-of",
        "2025-03-31",
        "--out",
        f"{tmp_path}/out",
    ]
    with listed_partitions(FACT_DAILY_STOCK) as price_partitions, listed_partitions(
        FACT_FINANCIALS
    ) as financial_partitions:
        assert cli.main(argv, spark) == 0
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), *columns),
        price_partitions | financial_partitions,
    ) == (expected, opened)


def test_latest_financials_excludes_statements_after_as_of_date(spark, market):
    with listed_partitions(FACT_FINANCIALS) as partitions:
        report_df = queries.latest_financials_as_of(
            spark, market.root, date(2025, 3, 30)
        )
    assert (collect_rows(report_df, "ticker", "revenue_b"), max(partitions)) == (
        [("GONE", 4), ("MOVED", 1)],
        202503,
    )


def test_recent_prices_deduplicates_attached_rows_before_limit(spark, tmp_path):
    warehouse = make_populated_warehouse(spark, tmp_path / "warehouse")
    prices(spark, [(1, 20250303, 7), (1, 20250601, 8)], first_key=100).write.parquet(
        f"{tmp_path}/outside"
    )
    warehouse.attach(FACT_DAILY_STOCK, f"{tmp_path}/outside")
    report_df = queries.recent_prices_as_of(
        spark, warehouse.root, date(2025, 3, 31), limit=2
    )
    assert collect_rows(report_df, "ticker", "market_cap_b") == [
        ("MOVED", 4000),
        ("GONE", 10_000),
    ]


@pytest.mark.parametrize("until", [3, 20, 99])
def test_overlapping_slices_become_disjoint_without_dropping_or_duplicating_rows(
    spark, until
):
    rng = random.Random(until)
    date_ranges = [sorted(rng.choices(range(5, 40), k=2)) for _ in range(5)]
    rows_per_range = [
        [(day, origin) for day in range(first, last + 1)]
        for origin, (first, last) in enumerate(date_ranges)
    ]
    make_df = partial(frame, spark, "date_key int, origin int")
    slices = disjoint_slices_until(
        [
            Stretch(last, partial(make_df, rows), first)
            for (first, last), rows in zip(date_ranges, rows_per_range)
        ],
        until,
    )
    assert all(
        earlier.last_day < later.first_day for earlier, later in zip(slices, slices[1:])
    )
    slice_dfs = [
        read_slice().selectExpr(
            "*", f"date_key BETWEEN {first} AND {last} AS is_inside"
        )
        for last, read_slice, first in slices
    ]
    assert collect_sorted_rows(union_all(slice_dfs)) == sorted(
        (*row, True) for rows in rows_per_range for row in rows if row[0] <= until
    )


def test_unpartitioned_history_is_split_into_exponentially_growing_slices(spark):
    slices = disjoint_slices_until(
        [Stretch(20260515, partial(prices, spark, PRICES))], 20250102
    )
    assert [date_slice.first_day for date_slice in slices] == [
        1,
        20220601,
        20231001,
        20240601,
        20241001,
        20241201,
        20250101,
    ]
