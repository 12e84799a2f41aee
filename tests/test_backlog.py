"""Test that a backlog load matches sequential nightly loads. The deliveries are synthetic and partly malformed."""

from __future__ import annotations

import random
from datetime import date
from functools import partial
from itertools import groupby
from pathlib import Path

import pytest
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    sample_data_dir,
    collect_sorted_rows,
)
from tickmart import cli
from tickmart.jobs import backlog, queries
from tickmart.schema import (
    CHANGE_FEED,
    COMPANY_FEED,
    DELIVERY_DATE_COLUMN,
    DELIVERY_LOG,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_TABLES,
    FACT_VALUATION,
    PRICE_FEED,
    REJECTED_CHANGES,
    REJECTED_LINES,
    VALUATION_FEED,
)
from tickmart.sources.dataset import read_table, create_scratch_warehouse
from tickmart.sources.deliveries import (
    DELIVERED_FEEDS,
    read_file_deliveries,
    read_landed_deliveries,
)
from tickmart.sources.records import FeedError
from tickmart.sql_files import load_equivalent_sql

DELIVERY_DATES = [date(2026, 5, 14), date(2026, 5, 15), date(2026, 5, 17)]


def quote(ticker, trade_date, close):
    return f"{ticker},{trade_date},1,1,1,{close},1,1,0"


# Maps each delivery date to its line ending and the records of each feed.
FILES = {
    "2026-06-01": (
        "\r",
        {
            COMPANY_FEED: ['A,"First\rCo",S,I,Ann,1990,H,5,T'],
            CHANGE_FEED: ["1,B,CEO,Early,2026-06-05", "x,A,CEO,Nameless,2026-06-05"],
            PRICE_FEED: [
                quote("A", "2026-05-29", 1),
                quote("B", "2026-05-29", 2),
                "short",
            ],
        },
    ),
    "2026-06-02": (
        "\r\n",
        {
            COMPANY_FEED: ["B,Second,S,I,Bo,1990,H,5,T", "A,Again,S,I,Ann,1990,H,5,T"],
            CHANGE_FEED: ["3,A,CEO,Cy,2026-06-09", "2,A,Sector,NULL,2026-6-4"],
            PRICE_FEED: [quote("A", "2026-05-29", 3), quote("A", "2026-05-29", 4)],
        },
    ),
    "2026-06-04": (
        "\n",
        {
            CHANGE_FEED: [
                "4,A,CEO,Late,2026-06-08",
                "1,B,CEO,Early,2026-06-05",
                "3,A,CEO,Cy,2026-06-09",
            ],
            PRICE_FEED: [quote("A", "2026-05-29", 5), quote("B", "2026-05-29", 6)],
            VALUATION_FEED: ["B\t2026-05-31" + "\t1" * 10],
        },
    ),
}


def write_feed(folder, feed, lines, line_end):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / feed.file_name).write_bytes(
        line_end.join([feed.header, *lines, ""]).encode()
    )


@pytest.fixture
def root(tmp_path):
    for delivery_date, (line_end, feeds) in FILES.items():
        for feed, lines in feeds.items():
            write_feed(tmp_path / "in" / delivery_date, feed, lines, line_end)
    return str(tmp_path / "in")


def setup_backlog(spark, data_dir):
    landing_dfs = {
        feed: read_table(spark, data_dir, feed.landing) for feed in DELIVERED_FEEDS
    }
    return create_scratch_warehouse(
        spark, data_dir, DIM_COMPANY, *FACT_TABLES
    ), read_landed_deliveries(landing_dfs)


def assert_files_are_loaded(warehouse):
    version_columns = [
        "company_key",
        "company_name",
        "sector",
        "ceo",
        "day(effective_date)",
        "day(expiry_date)",
    ]
    assert collect_sorted_rows(warehouse.read(DIM_COMPANY), *version_columns) == [
        (1, "First\rCo", "S", "Ann", 1, 4),
        (2, "Second", "S", "Bo", 2, 5),
        (3, "First\rCo", None, "Ann", 4, 9),
        (4, "First\rCo", None, "Cy", 9, None),
        (5, "Second", "S", "Early", 5, None),
    ]
    fact_columns = [
        "stock_fact_key",
        f"day({DELIVERY_DATE_COLUMN})",
        "line_id",
        "company_key",
        "close_price",
    ]
    assert collect_sorted_rows(warehouse.read(FACT_DAILY_STOCK), *fact_columns) == [
        (1, 1, 2, 1, 1),
        (2, 2, 2, 4, 3),
        (4, 4, 3, 5, 6),
    ]
    assert collect_rows(warehouse.read(FACT_VALUATION), "company_key", "pe_ratio") == [
        (5, 1)
    ]
    rejected_changes = collect_sorted_rows(
        warehouse.read(REJECTED_CHANGES), "change_id", "status"
    )
    assert rejected_changes == [
        (None, "no_id"),
        (1, "unknown_ticker"),
        (4, "too_early"),
    ]
    rejected_lines = collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "delivery", "line_id", "status"
    )
    assert rejected_lines == [(1, 3, "unknown_ticker"), (1, 4, "short")]
    assert collect_sorted_rows(
        warehouse.read(DELIVERY_LOG),
        "feed",
        f"day({DELIVERY_DATE_COLUMN})",
        "loaded",
        "errors",
        "skipped",
    ) == [
        ("company_changes", 1, 0, 2, 0),
        ("company_changes", 2, 2, 0, 0),
        ("company_changes", 4, 1, 1, 1),
        ("company_feed", 1, 1, 0, 0),
        ("company_feed", 2, 1, 0, 1),
        ("price_feed", 1, 1, 1, 1),
        ("price_feed", 2, 1, 0, 1),
        ("price_feed", 4, 1, 0, 1),
        ("valuation_feed", 4, 1, 0, 0),
    ]


def test_cli_loads_files_exactly_once_with_any_line_ending(
    spark, warehouse, root, capsys, caplog
):
    for expected_count in (3, 0):
        assert (
            cli.main(["backlog", "-w", warehouse.root, "--deliveries", root], spark)
            == 0
        )
        assert capsys.readouterr().out.count("price_feed") == expected_count
        write_feed(
            Path(root) / "2026-06-03", PRICE_FEED, [quote("A", "2026-05-28", 9)], "\n"
        )
    assert "any rows of 2026-06-03 must be delivered anew" in caplog.text
    assert (
        cli.main(
            ["backlog", "-w", warehouse.root, "--deliveries", root, "--reconcile"],
            spark,
        )
        == 0
    )
    assert [
        line[1:11] for line in capsys.readouterr().out.splitlines() if "late" in line
    ] == ["2026-06-03"]
    assert_files_are_loaded(warehouse.reopen())


def test_reconcile_detects_lines_added_removed_or_altered_after_load(
    spark, warehouse, root
):
    backlog.load_backlog(
        warehouse, read_file_deliveries(spark, root), until=date(2026, 6, 1)
    )
    first_day_dir, (line_end, feeds) = Path(root) / "2026-06-01", FILES["2026-06-01"]
    write_feed(
        first_day_dir,
        PRICE_FEED,
        [*feeds[PRICE_FEED], quote("A", "2026-05-28", 9)],
        line_end,
    )
    write_feed(first_day_dir, CHANGE_FEED, feeds[CHANGE_FEED][:1], line_end)
    write_feed(first_day_dir, COMPANY_FEED, feeds[COMPANY_FEED], "\r\n")
    report_df = backlog.reconcile(warehouse, read_file_deliveries(spark, root))
    actual = collect_rows(
        report_df,
        f"day({DELIVERY_DATE_COLUMN})",
        "feed",
        "delivered",
        "logged",
        "status",
    )
    assert actual[:4] == [
        (1, "company_changes", 1, 2, "withdrawn"),
        (1, "company_feed", 1, 1, "loaded"),
        (1, "price_feed", 4, 3, "late"),
        (2, "company_changes", 2, 0, "pending"),
    ]
    assert [row[-1] for row in actual[4:]] == ["pending"] * 5

    write_feed(
        first_day_dir,
        PRICE_FEED,
        [quote("A", "2026-05-29", 7), *feeds[PRICE_FEED][1:]],
        line_end,
    )
    write_feed(first_day_dir, CHANGE_FEED, feeds[CHANGE_FEED][::-1], line_end)
    deliveries = read_file_deliveries(spark, root)
    assert collect_rows(backlog.reconcile(warehouse, deliveries), "status")[:3] == [
        ("altered",),
        ("loaded",),
        ("altered",),
    ]
    warehouse.replace(DELIVERY_LOG, warehouse.read(DELIVERY_LOG).drop("checksum"))
    assert (
        collect_rows(backlog.reconcile(warehouse, deliveries), "status")[:3]
        == [("loaded",)] * 3
    )


def test_incremental_runs_resume_after_failure_and_match_single_run(
    spark, warehouse, root, tmp_path
):
    corrupt_file = tmp_path / "in" / "2026-06-04" / PRICE_FEED.file_name
    original_content = corrupt_file.read_bytes()
    corrupt_file.write_bytes(original_content + b'"')
    backlog.load_backlog(
        warehouse, read_file_deliveries(spark, root), until=date(2026, 6, 1)
    )
    assert backlog.get_loaded_days(warehouse) == {date(2026, 6, 1)}
    with pytest.raises(FeedError, match="2026-06-04/stock_data.csv is never closed"):
        backlog.load_backlog(
            warehouse.reopen(), read_file_deliveries(spark, root), days_per_step=1
        )
    reopened = warehouse.reopen()
    assert (max(backlog.get_loaded_days(reopened)), reopened.last_key(DIM_COMPANY)) == (
        date(2026, 6, 2),
        4,
    )
    corrupt_file.write_bytes(original_content)
    backlog.load_backlog(reopened, read_file_deliveries(spark, root))
    assert_files_are_loaded(warehouse.reopen())


def as_record(feed, row):
    if feed is CHANGE_FEED:
        row = {
            field: "NULL" if value is None else str(value)
            for field, value in row.items()
        }
    if "raw_line" in row:
        return row["raw_line"] + '"' * (row["raw_line"].count('"') % 2)
    return ",".join(
        '"' + row[field].replace('"', '""') + '"'
        for field in feed.fields
        if row[field] is not None
    )


def test_loading_sample_deliveries_from_files_matches_landing_tables(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    connection = connect_duckdb(data_dir)
    for feed in DELIVERED_FEEDS:
        landing_table = connection.sql(
            f"SELECT *, received_at::DATE AS day FROM {feed.name} ORDER BY day, 1"
        ).to_arrow_table()
        for day, day_rows in groupby(landing_table.to_pylist(), lambda row: row["day"]):
            write_feed(
                tmp_path / str(day),
                feed,
                map(partial(as_record, feed), day_rows),
                ("\n", "\r\n", "\r")[day.day % 3],
            )
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, *FACT_TABLES)
    log_df = backlog.load_backlog(warehouse, read_file_deliveries(spark, str(tmp_path)))
    companies_df = warehouse.read(DIM_COMPANY).select(*DIM_COMPANY.columns)
    for actual_df, query in (
        (log_df, queries.catch_up_log),
        (companies_df, queries.catch_up_companies),
    ):
        assert_same_rows(
            actual_df.toArrow(),
            connection.sql(load_equivalent_sql(query)).to_arrow_table(),
        )


def test_missing_deliveries_or_invalid_folder_date_raises(spark, tmp_path):
    with pytest.raises(FeedError, match="named after a day"):
        read_file_deliveries(spark, str(tmp_path))
    (tmp_path / "2026-02-30" / PRICE_FEED.file_name).mkdir(parents=True)
    with pytest.raises(FeedError, match="no real day"):
        read_file_deliveries(spark, str(tmp_path))
