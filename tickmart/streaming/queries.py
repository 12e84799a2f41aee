"""Entry points that run each streaming job given a Spark session and a dataset directory.

Each function replays one of the dataset's landing tables through its job in a scratch warehouse, restarting
the job between deliveries, and returns the final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.functions.finance import to_trillions
from tickmart.schema import (
    API_PAYLOADS,
    COMPANY_CHANGES,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_GRAIN,
    PRICE_FEED,
    Table,
)
from tickmart.sources.dataset import read_table, create_scratch_warehouse
from tickmart.sources.warehouse import Warehouse
from tickmart.streaming import averages, downloads, loads, prices
from tickmart.streaming.landing import StreamingJob, replay


def _replay_in_scratch_warehouse(
    spark: SparkSession, data_dir: str, job: StreamingJob, source: Table, *stored: Table
) -> Warehouse:
    return replay(
        job,
        create_scratch_warehouse(spark, data_dir, *stored),
        source,
        read_table(spark, data_dir, source),
    )


def stream_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the streaming price load inserts into the daily fact table."""
    warehouse = _replay_in_scratch_warehouse(
        spark,
        data_dir,
        loads.fact_load,
        PRICE_FEED.landing,
        DIM_COMPANY,
        FACT_DAILY_STOCK,
    )
    inserted_df = warehouse.read(FACT_DAILY_STOCK).filter("line_id IS NOT NULL")
    return inserted_df.select(*FACT_GRAIN, "line_id", *FACT_DAILY_STOCK.measures)


def stream_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that the change stream inserts into the company dimension."""
    warehouse = _replay_in_scratch_warehouse(
        spark, data_dir, loads.company_history, COMPANY_CHANGES, DIM_COMPANY
    )
    return (
        warehouse.read(DIM_COMPANY)
        .filter("change_id IS NOT NULL")
        .drop(*DIM_COMPANY.lineage)
    )


def stream_payload_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes deduplicated by ticker and date, keeping the earliest download."""
    return _replay_in_scratch_warehouse(
        spark, data_dir, downloads.payload_quotes, API_PAYLOADS
    ).read(downloads.QUOTES)


def stream_statement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged statements for quarters that have both an income statement and a balance sheet."""
    return _replay_in_scratch_warehouse(
        spark, data_dir, downloads.statement_merge, API_PAYLOADS
    ).read(downloads.MERGED_STATEMENTS)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each ticker."""
    return _replay_in_scratch_warehouse(
        spark, data_dir, prices.latest_quotes, PRICE_FEED.landing
    ).read(prices.QUOTE_BOARD)


def stream_sector_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count and total market cap per sector for each trading day in the price feed."""
    warehouse = _replay_in_scratch_warehouse(
        spark, data_dir, prices.sector_caps, PRICE_FEED.landing, DIM_COMPANY
    )
    totals = warehouse.read(prices.SECTOR_CAPS)
    return totals.withColumn("total_market_cap_t", to_trillions("market_cap")).drop(
        "market_cap"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of price feed lines with missing fields, unknown tickers, invalid dates or late arrival."""
    return _replay_in_scratch_warehouse(
        spark, data_dir, prices.feed_health, PRICE_FEED.landing, DIM_COMPANY
    ).read(prices.FEED_HEALTH)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming prices that move by 10% or more."""
    return _replay_in_scratch_warehouse(
        spark, data_dir, prices.price_alerts, PRICE_FEED.landing
    ).read(prices.PRICE_ALERTS)


def stream_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50-day and 200-day moving averages over stored and newly streamed prices."""
    warehouse = _replay_in_scratch_warehouse(
        spark,
        data_dir,
        averages.moving_averages,
        PRICE_FEED.landing,
        DIM_COMPANY,
        FACT_DAILY_STOCK,
    )
    return warehouse.read(averages.LIVE_AVERAGES)
