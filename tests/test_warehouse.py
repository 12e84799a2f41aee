"""Warehouse storage: atomic commits, partitioning by period and immutable data files."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    frame,
    listed_partitions,
    collect_rows,
    sample_data_dir,
    collect_sorted_rows,
    make_table_df,
    unreadable,
)
from tickmart import cli
from tickmart.jobs.load import load_facts
from tickmart.schema import DIM_COMPANY, DIM_SECTOR, FACT_DAILY_STOCK, PRICE_FEED
from tickmart.sources import upserts
from tickmart.sources.dataset import read_table, create_scratch_warehouse
from tickmart.sources.warehouse import WriteConflict
from tickmart.streaming.prices import QUOTE_BOARD


def make_prices_df(spark, *dates):
    return make_table_df(
        spark,
        FACT_DAILY_STOCK,
        [{"stock_fact_key": date_key, "date_key": date_key} for date_key in dates],
    )


def read_date_keys(warehouse, periods=None):
    return [
        date_key
        for (date_key,) in collect_sorted_rows(
            warehouse.reopen().read(FACT_DAILY_STOCK, periods), "date_key"
        )
    ]


def test_only_requested_partitions_are_read_or_replaced(spark, warehouse):
    warehouse.append(
        FACT_DAILY_STOCK, make_prices_df(spark, 20250102, 20250103, 20250203)
    )
    snapshot_df, (_, february) = warehouse.read(FACT_DAILY_STOCK), warehouse.folders(
        FACT_DAILY_STOCK
    )
    with unreadable(warehouse, [february]):
        assert read_date_keys(warehouse, [202501]) == [20250102, 20250103]
        warehouse.replace(FACT_DAILY_STOCK, make_prices_df(spark, 20250109), [202501])
    assert read_date_keys(warehouse) == [20250109, 20250203]
    assert february in warehouse.folders(FACT_DAILY_STOCK)
    assert snapshot_df.count() == 3
    assert collect_rows(warehouse.read_newest(FACT_DAILY_STOCK), "date_key") == [
        (20250203,)
    ]
    assert [folder.rpartition("/")[2] for folder in warehouse.unused_folders()] == [
        "period=202501"
    ]


def test_sector_report_reads_only_latest_partition(spark, warehouse, capsys):
    warehouse.append(
        DIM_COMPANY,
        make_table_df(
            spark, DIM_COMPANY, [{"ticker": "A", "sector": "Toys", "is_current": True}]
        ),
    )
    price_rows = [
        {"date_key": date_key, "company_key": 1}
        for date_key in (20241231, 20250102, 20250203)
    ]
    warehouse.append(
        FACT_DAILY_STOCK, make_table_df(spark, FACT_DAILY_STOCK, price_rows)
    )
    with unreadable(warehouse, warehouse.folders(FACT_DAILY_STOCK)[:-1]):
        assert (
            cli.main(["report", "sector_breakdown", "-w", warehouse.root], spark) == 0
        )
        assert (
            cli.main(["query", "sector_breakdown", "--data", warehouse.root], spark)
            == 0
        )
    assert capsys.readouterr().out.count("Toys") == 2
    warehouse.register_views()
    spark.sql("SELECT * FROM fact_daily_stock WHERE period = 202501").explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*period#\d+ = 202501", capsys.readouterr().out
    )


def test_attached_data_is_partitioned_on_first_partial_replace(
    spark, warehouse, tmp_path
):
    make_prices_df(spark, 20240506, 20250102, 20250304).write.parquet(
        f"{tmp_path}/outside"
    )
    warehouse.attach(FACT_DAILY_STOCK, f"{tmp_path}/outside")
    warehouse.append(FACT_DAILY_STOCK, make_prices_df(spark, 20250103))
    assert read_date_keys(warehouse, [202501]) == [20250102, 20250103]
    assert collect_rows(warehouse.read_newest(FACT_DAILY_STOCK), "max(date_key)") == [
        (20250304,)
    ]
    warehouse.replace(FACT_DAILY_STOCK, make_prices_df(spark, 20250109), [202501])
    assert read_date_keys(warehouse) == [20240506, 20250109, 20250304]
    assert sorted(warehouse.writes_per_partition(FACT_DAILY_STOCK)) == [
        202405,
        202501,
        202503,
    ]


def test_load_lists_only_affected_partitions(spark, warehouse):
    warehouse.append(
        DIM_COMPANY,
        make_table_df(spark, DIM_COMPANY, [{"ticker": "A", "is_current": True}]),
    )
    warehouse.append(
        FACT_DAILY_STOCK, make_prices_df(spark, 20250102, 20250203, 20250304)
    )
    lines_df = frame(
        spark, "line_id long, raw_line string", [(1, "A,2025-02-04,1,1,1,1,1,1,0")]
    )
    with listed_partitions(FACT_DAILY_STOCK) as partitions:
        assert load_facts(warehouse, PRICE_FEED, lines_df).loaded == 1
    assert partitions == {202502}


def test_compaction_merges_small_writes_and_skips_large_ones(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "MOST_WRITES", 2)
    warehouse.append(
        FACT_DAILY_STOCK,
        spark.range(20_000).selectExpr("id AS stock_fact_key", "20250102 AS date_key"),
    )
    [large_folder] = warehouse.folders(FACT_DAILY_STOCK)
    for date_key in (20250103, 20250106):
        warehouse.append(FACT_DAILY_STOCK, make_prices_df(spark, date_key))
    upserts.compact_small_writes(warehouse, FACT_DAILY_STOCK)
    first_folder, compacted_folder = warehouse.folders(FACT_DAILY_STOCK)
    assert (
        first_folder == large_folder
        and warehouse.read_folders(FACT_DAILY_STOCK, [compacted_folder]).count() == 2
    )


def test_failed_transaction_rolls_back(spark, warehouse):
    warehouse.append(FACT_DAILY_STOCK, make_prices_df(spark, 20250102))
    with pytest.raises(PySparkException), warehouse.transaction():
        warehouse.replace(FACT_DAILY_STOCK, make_prices_df(spark, 20260102))
        warehouse.append(
            DIM_SECTOR,
            spark.range(1).selectExpr("raise_error(string(id)) AS sector_name"),
        )
    assert read_date_keys(warehouse) == [20250102]
    assert warehouse.last_key(FACT_DAILY_STOCK) == 20250102


def test_concurrent_write_raises_conflict_and_succeeds_on_retry(spark, warehouse):
    concurrent_writer = warehouse.reopen()
    warehouse.append(FACT_DAILY_STOCK, make_prices_df(spark, 20250102))
    with pytest.raises(WriteConflict), concurrent_writer.transaction():
        concurrent_writer.create(DIM_SECTOR)
        concurrent_writer.append(FACT_DAILY_STOCK, make_prices_df(spark, 20250103))
    assert (concurrent_writer.reopen().table_names(), read_date_keys(warehouse)) == (
        ["fact_daily_stock"],
        [20250102],
    )
    concurrent_writer.reopen().append(FACT_DAILY_STOCK, make_prices_df(spark, 20250103))
    assert read_date_keys(warehouse) == [20250102, 20250103]


def test_reopen_finds_latest_commit(warehouse):
    for batch_id in range(9):
        warehouse.record_batch("stream", batch_id)
        assert warehouse.reopen().last_batch("stream") == batch_id


def test_attached_data_is_readable_but_never_modified(spark):
    data_dir = sample_data_dir("sf0.001")
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, DIM_COMPANY)
    [(count, last_key)] = collect_rows(
        read_table(spark, data_dir, DIM_COMPANY), "count(*)", "max(company_key)"
    )
    warehouse.register_views()
    assert (spark.table("dim_company").count(), warehouse.last_key(DIM_COMPANY)) == (
        count,
        last_key,
    )
    warehouse.clear(DIM_COMPANY)
    assert read_table(spark, warehouse.root, DIM_COMPANY).count() == 0
    assert read_table(spark, data_dir, DIM_COMPANY).count() == count
    with pytest.raises(LookupError):
        read_table(spark, warehouse.root, DIM_SECTOR)
