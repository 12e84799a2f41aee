"""Deduplication and top-N selection per key. Rows are reduced map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # One aggregate per column allows hash aggregation for numeric types and pruning of unused columns.
        return grouped.agg(
            *[
                F.expr(f"{agg_func}({column}, {order_by[0]}) AS {column}")
                for column in value_cols
            ]
        )
    selected_row = F.expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS chosen"
    )
    return grouped.agg(selected_row).select(*keys, "chosen.*")


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key by ``order_by``, which must have no ties. Supports streaming DataFrames."""
    return _one_per_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key by ``order_by``, which must have no ties. Supports streaming DataFrames."""
    return _one_per_key(df, keys, order_by, "max_by")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by the SQL ordering ``order_by``, numbered in a ``position`` column.

    Spark applies limits of up to 1,000 before the shuffle, so each task sends at most ``limit`` rows per key.
    """
    position = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", position).filter(f"position <= {limit}")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns, such as parsed text, without predicate pushdown.

    Spark would push a plain filter below the projection and evaluate the columns twice. It does not move a generator.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _is_kept"
    ).drop("_is_kept")
