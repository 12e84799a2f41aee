"""An index of the months in which each ticker has price rows, used to prune partitions in single-ticker lookups.

Many tickers have rows in only a few of the stored months. A query for their latest prices never reaches its limit, so
without the index it would scan every month. The index is bucketed by ticker, so a lookup reads one bucket. It is
append-only: no job removes a ticker's last row from a month, and a stale entry would only cost an extra read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.recency import Stretch
from tickmart.schema import (
    BY_MONTH,
    BY_TICKER_HASH,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    Table,
)
from tickmart.sources.upserts import compact_small_writes
from tickmart.sources.warehouse import Warehouse

TRADED_MONTHS = Table(
    "traded_months", {"ticker": "string", "month": "int"}, divided=BY_TICKER_HASH
)


def _entries(prices: DataFrame, companies: DataFrame) -> DataFrame:
    company_months = prices.selectExpr(
        "company_key", f"int({BY_MONTH.sql}) AS month"
    ).distinct()
    return (
        company_months.join(companies, "company_key")
        .select(*TRADED_MONTHS.columns)
        .distinct()
    )


def refresh_month_index(warehouse: Warehouse) -> int:
    """Refresh ``traded_months`` and return the number of entries written.

    The first call scans the keys of all price rows. Later calls are incremental and scan only newly written folders.
    """
    changes = warehouse.changes_since(TRADED_MONTHS, FACT_DAILY_STOCK)
    count = 0
    build_entries = partial(_entries, companies=warehouse.read(DIM_COMPANY))
    with warehouse.transaction():
        if changes is None:
            count = warehouse.replace(
                TRADED_MONTHS, build_entries(warehouse.read(FACT_DAILY_STOCK))
            )
        elif changes.partitions:
            rewritten = warehouse.read(FACT_DAILY_STOCK, changes.rewritten)
            incoming = build_entries(
                rewritten.unionByName(
                    warehouse.read_folders(FACT_DAILY_STOCK, changes.appended)
                )
            )
            existing = warehouse.read(TRADED_MONTHS).filter(
                F.col("month").isin(sorted(changes.partitions))
            )
            count = warehouse.append(
                TRADED_MONTHS,
                incoming.join(existing, TRADED_MONTHS.columns, "left_anti"),
            )
            compact_small_writes(warehouse, TRADED_MONTHS)
        warehouse.record_source(TRADED_MONTHS, FACT_DAILY_STOCK)
    return count


def _get_indexed_months(warehouse: Warehouse, ticker: str) -> set[int]:
    ticker_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(ticker).alias("ticker")
    )
    [bucket] = ticker_df.selectExpr(warehouse.partition_sql(TRADED_MONTHS)).first()
    return {
        entry.month
        for entry in warehouse.read(TRADED_MONTHS, [bucket])
        .filter(F.col("ticker") == ticker)
        .collect()
    }


def get_price_segments(
    warehouse: Warehouse, ticker: str | None = None
) -> list[Stretch]:
    """Return the date slices of the price table that may contain ``ticker``: at least one, and all without an index.

    Months written since the last index refresh are always included.
    """
    changes = warehouse.changes_since(TRADED_MONTHS, FACT_DAILY_STOCK)
    if ticker is None or changes is None:
        return warehouse.stretches(FACT_DAILY_STOCK)
    read_days = partial(warehouse.read_days, FACT_DAILY_STOCK)
    month_ends = [
        100 * month + 31
        for month in _get_indexed_months(warehouse, ticker) | changes.partitions
    ]
    slices = [
        Stretch(end, partial(read_days, range(end - 30, end + 1)), end - 30)
        for end in month_ends
    ]
    return slices or [Stretch(0, partial(read_days, []))]
