"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Container, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmart.schema import Table
from tickmart.sources.warehouse import Warehouse

TOLERANCE = 1e-9


def sample_data_dir(scale: str) -> str:
    """Return the directory of the sample dataset for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table of the dataset registered as a view."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def _coerce_value(value: object, sql_type: str) -> object:
    if value is None:
        return None
    if sql_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and sql_type == "date":
        return date.fromisoformat(value)
    if isinstance(value, str) and sql_type == "timestamp":
        return datetime.fromisoformat(value).replace(tzinfo=UTC)
    return value


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Missing columns are null, except the key, which counts from 1."""
    typed_rows = [
        {
            column: _coerce_value({table.key: row_number, **row}.get(column), sql_type)
            for column, sql_type in table.types.items()
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        typed_rows, to_arrow_schema(StructType.fromDDL(table.ddl()))
    )


def make_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def frame(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, selecting all columns or the given SQL expressions."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def read_exported_lines(export_dir: str) -> list[str]:
    """Return the header of an export, followed by the data lines of all its part files."""
    lines_per_file = [
        file.read_text("utf-8").splitlines()
        for file in sorted(Path(urlparse(export_dir).path).glob("part-*"))
    ]
    return [
        lines_per_file[0][0],
        *[line for lines in lines_per_file for line in lines[1:]],
    ]


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return _sort_rows(collect_rows(df, *columns))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return one == other


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and float differences within ``TOLERANCE``."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows, expected_rows = (
        _sort_rows(list(zip(*table.to_pydict().values())))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def unreadable(warehouse: Warehouse, folders: list[str]) -> Iterator[None]:
    """Temporarily corrupt the part files in the given warehouse folders, so that any job that reads one fails."""
    root = Path(urlparse(warehouse.root).path)
    original_contents = {
        file: file.read_bytes()
        for folder in folders
        for file in (root / folder).glob("part-*")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def month_folders(
    warehouse: Warehouse, table: Table, months: Container[int]
) -> list[str]:
    return [
        folder
        for month, folders in warehouse.folders_by_partition(table).items()
        if month in months
        for folder in folders
    ]


@contextmanager
def listed_partitions(table: Table) -> Iterator[set[int]]:
    """Record the table partitions passed to Spark's Parquet reader, which triggers a file listing, inside the block."""
    partitions = set()
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader: DataFrameReader, *paths: str) -> DataFrame:
        partitions.update(
            int(path.rpartition("=")[2])
            for path in paths
            if f"/{table.name}/write=" in path
        )
        return original_parquet(reader, *paths)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", parquet_spy)
        yield partitions
