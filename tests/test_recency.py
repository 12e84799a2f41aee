"""Partition pruning tests: reports on the latest rows read only the month partitions they need."""

from __future__ import annotations

import pytest

from tests.support import (
    listed_partitions,
    month_folders,
    collect_rows,
    sample_data_dir,
    collect_sorted_rows,
    make_table_df,
    unreadable,
)
from tickmart import cli
from tickmart.models.queries import fair_value_model
from tickmart.plans import queries, reports
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS
from tickmart.sources.dataset import attach_tables, read_table
from tickmart.sources.month_index import TRADED_MONTHS
from tickmart.sources.warehouse import Warehouse

# Company versions in company_key order, and the months in which each key has a price on the 5th and the 20th.
VERSIONS = [("A", True), ("B", True), ("GONE", True), ("MOVED", False), ("MOVED", True)]
MONTHS = {
    1: range(202501, 202508),
    2: range(202501, 202508),
    3: [202501, 202502, 202504],
    4: [202506, 202508],
}


def make_prices_df(spark, days):
    return make_table_df(
        spark,
        FACT_DAILY_STOCK,
        [{"company_key": key, "date_key": day} for key, day in days],
    )


def companies(spark):
    return make_table_df(
        spark,
        DIM_COMPANY,
        [{"ticker": ticker, "is_current": flag} for ticker, flag in VERSIONS],
    )


def collect_ticker_dates(report_df):
    return collect_rows(report_df, "ticker", "string(full_date)")


def make_populated_warehouse(spark, root_dir):
    warehouse = Warehouse(spark, str(root_dir))
    warehouse.append(DIM_COMPANY, companies(spark))
    fact_keys = [
        (key, 100 * month + day)
        for key, months in MONTHS.items()
        for month in months
        for day in (5, 20)
    ]
    warehouse.append(FACT_DAILY_STOCK, make_prices_df(spark, fact_keys))
    return warehouse


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    return make_populated_warehouse(spark, tmp_path_factory.mktemp("market"))


@pytest.fixture
def indexed(spark, tmp_path):
    warehouse = make_populated_warehouse(spark, tmp_path)
    assert cli.main(["maintain", "index", "-w", warehouse.root], spark) == 0
    return warehouse.reopen()


def search(warehouse, ticker, limit=100):
    """Run recent_prices for a ticker and return the row count and the price partitions (months) it listed."""
    with listed_partitions(FACT_DAILY_STOCK) as months, listed_partitions(
        TRADED_MONTHS
    ) as buckets:
        row_count = len(
            collect_ticker_dates(
                queries.recent_prices(warehouse.spark, warehouse.root, ticker, limit)
            )
        )
    assert len(buckets) <= 1
    return row_count, sorted(months)


@pytest.mark.parametrize(
    ("ticker", "limit", "oldest_month", "expected"),
    [
        (
            None,
            3,
            202507,
            [("A", "2025-07-20"), ("B", "2025-07-20"), ("A", "2025-07-05")],
        ),
        ("B", 2, 202507, [("B", "2025-07-20"), ("B", "2025-07-05")]),
        (
            "B",
            3,
            202506,
            [("B", "2025-07-20"), ("B", "2025-07-05"), ("B", "2025-06-20")],
        ),
        (
            "GONE",
            3,
            202502,
            [("GONE", "2025-04-20"), ("GONE", "2025-04-05"), ("GONE", "2025-02-20")],
        ),
        (None, 0, 202508, []),
    ],
)
def test_recent_prices_stops_scanning_partitions_at_limit(
    spark, market, ticker, limit, oldest_month, expected
):
    older_partitions = month_folders(market, FACT_DAILY_STOCK, range(oldest_month))
    with unreadable(market, older_partitions), listed_partitions(
        FACT_DAILY_STOCK
    ) as months:
        assert (
            collect_ticker_dates(
                queries.recent_prices(spark, market.root, ticker, limit)
            )
            == expected
        )
    assert months == set(range(oldest_month, 202509))


def test_result_below_limit_has_all_rows_and_reads_only_matching_partitions(
    spark, market
):
    report_df = queries.recent_prices(spark, market.root, "GONE")
    with unreadable(
        market,
        month_folders(market, FACT_DAILY_STOCK, [202503, *range(202505, 202509)]),
    ):
        assert len(collect_ticker_dates(report_df)) == 6
    assert (
        collect_ticker_dates(queries.recent_prices(spark, market.root, "MOVED")) == []
    )


def test_unknown_ticker_reads_no_price_files(spark, market):
    with unreadable(market, market.folders(FACT_DAILY_STOCK)):
        assert (
            collect_ticker_dates(queries.recent_prices(spark, market.root, "NOBODY"))
            == []
        )


def test_cli_prunes_partitions_with_follow_versions(spark, market, capsys):
    command = [
        "report",
        "recent_prices",
        "-w",
        market.root,
        "--ticker",
        "MOVED",
        "--limit",
        "3",
        "--follow-versions",
    ]
    with unreadable(market, month_folders(market, FACT_DAILY_STOCK, range(202506))):
        assert cli.main(command, spark) == 0
    assert capsys.readouterr().out.count("MOVED") == 3


def test_month_index_prunes_partitions_by_ticker(spark, indexed, capsys):
    assert search(indexed, "GONE") == (6, [202501, 202502, 202504])
    assert search(indexed, "GONE", 2) == (2, [202504])
    assert search(indexed, "NO'BODY") == (0, [])
    command = [
        "report",
        "recent_prices",
        "-w",
        indexed.root,
        "--ticker",
        "MOVED",
        "--follow-versions",
    ]
    with listed_partitions(FACT_DAILY_STOCK) as months:
        assert cli.main(command, spark) == 0
    assert (capsys.readouterr().out.count("MOVED"), months) == (4, {202506, 202508})


def test_attached_rows_merge_with_month_partitions_in_date_order(
    spark, warehouse, tmp_path
):
    make_prices_df(spark, [(1, 20250901), (1, 20250310), (1, 20240101)]).write.parquet(
        f"{tmp_path}/outside"
    )
    warehouse.attach(FACT_DAILY_STOCK, f"{tmp_path}/outside")
    warehouse.append(
        FACT_DAILY_STOCK,
        make_prices_df(spark, [(2, 20250310), (2, 20250311), (2, 20250102)]),
    )
    with unreadable(warehouse, month_folders(warehouse, FACT_DAILY_STOCK, [202501])):
        report_df = reports.recent_prices(
            warehouse.stretches(FACT_DAILY_STOCK), companies(spark), limit=4
        )
        assert collect_ticker_dates(report_df) == [
            ("A", "2025-09-01"),
            ("B", "2025-03-11"),
            ("A", "2025-03-10"),
            ("B", "2025-03-10"),
        ]


def test_date_and_company_filters_are_pushed_down_to_plain_parquet_table(spark):
    plan = (
        queries.idle_ticker_prices(spark, sample_data_dir("sf0.001"), limit=1)
        ._jdf.queryExecution()
        .sparkPlan()
    )
    leaves = plan.collectLeaves()
    [scan] = [
        leaves.apply(i)
        for i in range(leaves.size())
        if "parquet" in leaves.apply(i).nodeName()
    ]
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert (
        "EqualTo(date_key," in pushed_filters
        and "GreaterThanOrEqual(company_key," in pushed_filters
    )


def test_empty_warehouse_has_no_recent_prices(warehouse):
    assert (
        collect_ticker_dates(
            reports.recent_prices(
                warehouse.stretches(FACT_DAILY_STOCK), warehouse.read(DIM_COMPANY)
            )
        )
        == []
    )


def test_fair_value_model_reads_only_latest_partition(spark, warehouse):
    data_dir = sample_data_dir("sf0.001")
    attach_tables(warehouse, data_dir, DIM_COMPANY, FACT_FINANCIALS)
    warehouse.append(
        FACT_DAILY_STOCK,
        read_table(spark, data_dir, FACT_DAILY_STOCK).filter("date_key > 20260000"),
    )
    columns = "company_key", "float(cap_to_fitted)"
    with unreadable(warehouse, warehouse.folders(FACT_DAILY_STOCK)[:-1]):
        fitted = collect_sorted_rows(fair_value_model(spark, warehouse.root), *columns)
    assert fitted and fitted == collect_sorted_rows(
        fair_value_model(spark, data_dir), *columns
    )
