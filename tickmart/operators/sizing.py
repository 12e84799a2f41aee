"""Size-based broadcast and repartitioning decisions. These affect performance only, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs below this size parse quickly enough without repartitioning.
_MIN_REPARTITION_BYTES = 2**18
# At or above this size per core, the file splits already keep every core busy.
_TARGET_BYTES_PER_CORE = 3 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes. It ignores filters and greatly overestimates joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(table: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` of a table's session, in bytes."""
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    return estimated_bytes(table) <= get_broadcast_threshold(table)


def row_count_fits_broadcast(table: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows of ``table`` fit the broadcast threshold, assuming narrow rows."""
    return row_count * table._jdf.schema().defaultSize() <= get_broadcast_threshold(
        table
    )


def broadcast_if_few_rows(table: DataFrame, row_count: int) -> DataFrame:
    """Broadcast ``table`` if its ``row_count`` rows fit the broadcast threshold."""
    return F.broadcast(table) if row_count_fits_broadcast(table, row_count) else table


def broadcast_if_small(table: DataFrame, as_large_as: DataFrame) -> DataFrame:
    """Broadcast a ``table`` whose size Spark cannot estimate if its upper bound, ``as_large_as``, fits the threshold."""
    return F.broadcast(table) if fits_broadcast(as_large_as) else table


def repartition_small_input(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small input by ``partition_col`` so that parsing uses all cores.

    A few megabytes of compressed text form a single file split but take many seconds to parse. Larger inputs
    and streaming DataFrames are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        < estimated_bytes(df)
        < num_cores * _TARGET_BYTES_PER_CORE
    ):
        return df
    return df.repartition(num_cores, partition_col)
