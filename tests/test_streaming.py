"""Streaming jobs under restarts, replayed batches and out-of-order data. ``test_against_sql`` covers the happy path."""

from __future__ import annotations

import gc
import json
import time
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward import write_dataset
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
    unreadable,
)
from tickmart.schema import (
    API_PAYLOADS,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    PRICE,
    PRICE_FEED,
)
from tickmart.sources import upserts
from tickmart.sources.dataset import read_table
from tickmart.sql_files import load_equivalent_sql, expand_includes
from tickmart.streaming import averages, downloads, loads, queries
from tickmart.streaming.landing import read_landing_stream, run_available_now

# CLI names of the jobs that tolerate out-of-order input, and of those that require ordered input.
UNORDERED_STREAMS = [
    "payload_quotes",
    "statement_merge",
    "latest_quotes",
    "feed_health",
    "company_history",
]
ORDERED_STREAMS = ["price_load", "sector_caps", "price_alerts", "moving_averages"]
VERSIONS_SQL = expand_includes(
    (
        Path(queries.__file__).parent / "sql" / "company_versions_without_keys.sql"
    ).read_text()
)


def test_late_quotes_update_later_averages_and_duplicates_are_ignored(spark, tmp_path):
    """Each ticker has a close every other day and receives one late quote, late by a different number of rows."""
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(520)]
    row_lags = [0, 1, 19, 20, 21, 22, 60, 249]
    tables = {
        DIM_COMPANY: [{"ticker": f"T{lag}", "is_current": True} for lag in row_lags],
        FACT_DAILY_STOCK: [
            {
                "company_key": company_key,
                "date_key": int(f"{day:%Y%m%d}"),
                "close_price": day.day,
            }
            for company_key in range(1, len(row_lags) + 1)
            for day in days[:500:2]
        ],
        PRICE_FEED.landing: [
            {
                "ticker": f"T{lag}",
                "trade_date": str(day),
                "close_price": str(1000 * delivery),
            }
            for delivery in (1, 2, 3)
            for lag in row_lags
            for day in [days[499 - 2 * lag] if delivery < 3 else days[510]]
        ],
    }
    data_dir = write_dataset(tmp_path, tables)
    expected = connect_duckdb(data_dir).sql(
        load_equivalent_sql(queries.stream_moving_averages)
    )
    assert_same_rows(
        queries.stream_moving_averages(spark, data_dir).toArrow(),
        expected.to_arrow_table(),
    )


def test_on_time_quote_only_appends_and_very_late_quote_recomputes_averages(
    spark, warehouse
):
    weekly_date_keys = [
        int(f"{date(2022, 1, 3) + timedelta(weeks=offset):%Y%m%d}")
        for offset in range(210)
    ]
    closes = [
        {"company_key": 1, "date_key": date_key, "close_price": 10}
        for date_key in weekly_date_keys
    ]
    warehouse.append(
        DIM_COMPANY,
        make_table_df(spark, DIM_COMPANY, [{"ticker": "A", "is_current": True}]),
    )
    warehouse.append(FACT_DAILY_STOCK, make_table_df(spark, FACT_DAILY_STOCK, closes))
    averages.initialize_moving_averages(warehouse)
    folders_before = warehouse.folders(averages.LIVE_AVERAGES)

    def add_quotes_on(*date_keys):
        schema = f"ticker string, date_key int, close_price {PRICE}, line_id long"
        averages.add_quotes(
            warehouse,
            frame(
                spark,
                schema,
                [("A", date_key, Decimal(210), date_key) for date_key in date_keys],
            ),
        )

    def read_latest_averages():
        return collect_rows(
            warehouse.read_days(averages.LIVE_AVERAGES, [20260112]),
            "moving_avg_50",
            "moving_avg_200",
        )

    with unreadable(warehouse, folders_before):
        add_quotes_on(weekly_date_keys[-1], 20260112)
    assert warehouse.folders(averages.LIVE_AVERAGES)[:-1] == folders_before
    assert read_latest_averages() == [(14, 11)]
    add_quotes_on(20230104)
    assert read_latest_averages() == [(14, 12)]
    assert [
        folder
        for folder in warehouse.folders(averages.LIVE_AVERAGES)
        if folder in folders_before
    ] == folders_before[:12]


def test_duplicate_quote_reads_no_partitions_and_late_quote_reads_only_longest_window(
    spark, warehouse
):
    date_keys = [
        int(f"{date(2024, 1, 1) + timedelta(offset):%Y%m%d}") for offset in range(500)
    ]
    closes = [
        {"company_key": 1, "date_key": date_key, "close_price": 10}
        for date_key in date_keys
        if date_key != 20240115
    ]
    warehouse.append(
        DIM_COMPANY,
        make_table_df(spark, DIM_COMPANY, [{"ticker": "A", "is_current": True}]),
    )
    warehouse.append(FACT_DAILY_STOCK, make_table_df(spark, FACT_DAILY_STOCK, closes))
    averages.initialize_moving_averages(warehouse)
    folders_before = warehouse.folders(averages.LIVE_AVERAGES)
    schema = f"ticker string, date_key int, close_price {PRICE}, line_id long"
    with unreadable(warehouse, folders_before):
        averages.add_quotes(
            warehouse, frame(spark, schema, [("A", 20240116, Decimal(210), 1)])
        )
    with unreadable(warehouse, folders_before[8:]):
        averages.add_quotes(
            warehouse, frame(spark, schema, [("A", 20240115, Decimal(210), 1)])
        )
    # The last 200-day window that includes 15 January ends on 1 August.
    window_boundary_df = warehouse.read_days(
        averages.LIVE_AVERAGES, [20240801, 20240802]
    )
    assert collect_sorted_rows(window_boundary_df, "date_key", "moving_avg_200") == [
        (20240801, 11),
        (20240802, 10),
    ]
    assert [
        folder
        for folder in warehouse.folders(averages.LIVE_AVERAGES)
        if folder in folders_before
    ] == folders_before[8:]


@pytest.fixture
def download(spark, warehouse, tmp_path):
    def land_and_process(job, *payloads):
        rows = [
            dict(zip(["payload_id", "endpoint", "body"], payload), ticker="A")
            for payload in payloads
        ]
        make_table_df(spark, API_PAYLOADS, rows).write.parquet(
            f"{tmp_path}/landing", "append"
        )
        run_available_now(
            job(
                warehouse,
                read_landing_stream(spark, f"{tmp_path}/landing", API_PAYLOADS),
            )
        )

    return land_and_process


def make_daily_payload(payload_id, *days):
    return (
        payload_id,
        "daily",
        "header\n" + "".join(f"{day},1,1,1,{payload_id}\n" for day in days),
    )


def test_new_dates_are_appended_and_only_earlier_payload_rewrites_partition(
    warehouse, download
):
    download(
        downloads.payload_quotes,
        make_daily_payload(2, "2026-01-05", "2026-02-05", "2026-02-06", "2026-03-05"),
    )
    january, february, march = warehouse.folders(downloads.QUOTES)
    with unreadable(warehouse, [january]):
        download(
            downloads.payload_quotes,
            make_daily_payload(3, "2026-02-05", "2026-03-05", "2026-03-06"),
        )
        assert warehouse.folders(downloads.QUOTES)[:-1] == [january, february, march]
        download(
            downloads.payload_quotes, make_daily_payload(1, "2026-02-05", "2026-03-09")
        )
    assert {january, february, march} - set(warehouse.folders(downloads.QUOTES)) == {
        february
    }
    closes = collect_sorted_rows(
        warehouse.read(downloads.QUOTES), "trade_date", "close_price"
    )
    assert [close for _, close in closes] == [2, 1, 2, 2, 3, 1]


def test_new_or_duplicate_quarter_does_not_rewrite_existing_statements(
    warehouse, download
):
    def make_statement_payloads(first_id, *quarters):
        body = json.dumps(
            {
                "quarterlyReports": [
                    {"fiscalDateEnding": quarter} for quarter in quarters
                ]
            }
        )
        return (first_id, "income", body), (first_id + 1, "balance", body)

    download(downloads.statement_merge, *make_statement_payloads(1, "2026-03-31"))
    folders_before = warehouse.folders(downloads.MERGED_STATEMENTS)
    download(
        downloads.statement_merge,
        *make_statement_payloads(3, "2026-06-30", "2026-03-31"),
    )
    assert warehouse.folders(downloads.MERGED_STATEMENTS)[:-1] == folders_before
    assert collect_sorted_rows(
        warehouse.read(downloads.MERGED_STATEMENTS), "income_payload_id"
    ) == [(1,), (3,)]


def test_stream_compacts_small_writes(warehouse, download, monkeypatch):
    monkeypatch.setattr(upserts, "MOST_WRITES", 2)
    for day in (1, 2, 3):
        download(downloads.payload_quotes, make_daily_payload(day, f"2026-03-0{day}"))
    assert (
        len(warehouse.folders(downloads.QUOTES)),
        warehouse.read(downloads.QUOTES).count(),
    ) == (1, 3)
