"""Write streaming micro-batches to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickmart.schema import Table
from tickmart.sources.upserts import compact_small_writes
from tickmart.sources.warehouse import Warehouse, WriteConflict


def build_exactly_once_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per micro-batch and commits its writes atomically with the batch ID.

    Spark may replay the last batch after a restart. An already committed batch is written to the ``noop``
    sink so that a stateful query can still save its state. On a write conflict, the batch is retried
    against the latest snapshot. Checkpoints are stored under the warehouse root. Partitions that have
    accumulated many small writes are compacted in the same transaction.
    """
    name = warehouse.stream_name(name)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if batch_id <= warehouse.last_batch(name):
            batch_df.write.format("noop").mode("append").save()
        while batch_id > warehouse.last_batch(name):
            with suppress(WriteConflict), warehouse.transaction():
                process_batch(batch_df)
                for table in list(warehouse.written_tables):
                    compact_small_writes(warehouse, table)
                warehouse.record_batch(name, batch_id)
            warehouse.refresh()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/_streams/{name}")


def add_to_totals(
    warehouse: Warehouse, table: Table, keys: Sequence[str], amounts: DataFrame
) -> None:
    """Add ``amounts`` to an aggregate table whose non-key columns are all sums grouped by ``keys``."""
    sum_exprs = [
        F.expr(f"sum({column}) AS {column}")
        for column in table.columns
        if column not in keys
    ]
    warehouse.replace(
        table, amounts.unionByName(warehouse.read(table)).groupBy(*keys).agg(*sum_exprs)
    )
