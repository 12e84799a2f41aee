"""Read datasets: either a folder with one ``<table>.parquet`` file or folder per table, or a warehouse root."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.functions.dates import date_key_from_date
from tickmart.operators.materialize import scratch_folder
from tickmart.operators.recency import Stretch, split_into_date_slices
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, Table
from tickmart.sources.month_index import get_price_segments
from tickmart.sources.warehouse import Warehouse


class MissingTable(LookupError):
    """Raised when a requested table does not exist in the warehouse."""


def _open_warehouse_with_tables(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...]
) -> Warehouse | None:
    if not Warehouse.exists(spark, data_dir):
        return None
    warehouse = Warehouse(spark, data_dir)
    if missing := [
        table.name for table in tables if table.name not in warehouse.table_names()
    ]:
        raise MissingTable(f"The warehouse at {data_dir} has no table {missing[0]}.")
    return warehouse


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, newest: Table | None = None
) -> list[DataFrame]:
    """Read tables from a dataset in the given order. Warehouse tables all come from the same snapshot.

    ``newest`` marks a table for which only the latest date is needed, so a warehouse prunes its older partitions.
    """
    if warehouse := _open_warehouse_with_tables(spark, data_dir, tables):
        dfs = [
            warehouse.read_newest(table) if table is newest else warehouse.read(table)
            for table in tables
        ]
        return [df.select(*table.columns) for df, table in zip(dfs, tables)]
    return [
        spark.read.schema(table.ddl()).parquet(f"{data_dir}/{table.name}.parquet")
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table from a dataset."""
    return read_tables(spark, data_dir, table)[0]


def read_price_segments(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> tuple[list[Stretch], DataFrame]:
    """Return the prices as lazily loaded date slices, and the companies from the same snapshot.

    If ``ticker`` is given, slices known to contain no rows for it are skipped.
    """
    if warehouse := _open_warehouse_with_tables(
        spark, data_dir, (FACT_DAILY_STOCK, DIM_COMPANY)
    ):
        return get_price_segments(warehouse, ticker), warehouse.read(DIM_COMPANY)
    return split_into_date_slices(
        read_table(spark, data_dir, FACT_DAILY_STOCK)
    ), read_table(spark, data_dir, DIM_COMPANY)


def read_until(
    spark: SparkSession, data_dir: str, fact_table: Table, end_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the facts up to and including ``end_date``, and the companies. A warehouse prunes later partitions."""
    if warehouse := _open_warehouse_with_tables(
        spark, data_dir, (fact_table, DIM_COMPANY)
    ):
        return warehouse.read_until(
            fact_table, date_key_from_date(end_date)
        ), warehouse.read(DIM_COMPANY)
    facts, companies = read_tables(spark, data_dir, fact_table, DIM_COMPANY)
    return facts.filter(f"date_key <= {date_key_from_date(end_date)}"), companies


def attach_tables(warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Register a dataset's ``tables`` in a warehouse without copying their data."""
    source_warehouse = _open_warehouse_with_tables(warehouse.spark, data_dir, tables)
    with warehouse.transaction():
        for table in tables:
            for folder in (
                source_warehouse.folders(table)
                if source_warehouse
                else [f"{table.name}.parquet"]
            ):
                warehouse.attach(
                    table, folder if ":/" in folder else f"{data_dir}/{folder}"
                )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse initialized from a dataset's ``tables``, leaving the dataset unmodified."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    attach_tables(warehouse, data_dir, *tables)
    return warehouse
