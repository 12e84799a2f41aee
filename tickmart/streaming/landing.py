"""Read a landing directory as a stream and replay stored tables through streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickmart.operators.materialize import scratch_folder
from tickmart.operators.ordering import split_id_ranges
from tickmart.operators.sizing import repartition_small_input
from tickmart.schema import Table
from tickmart.session import changed_settings
from tickmart.sources.storage import Folder
from tickmart.sources.warehouse import Warehouse

StreamingJob = Callable[[Warehouse, DataFrame], DataStreamWriter]

# Parquet files split only at row group boundaries, so small row groups let many tasks parse one file in parallel.
_ROWS_PER_GROUP = 100_000


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir`` using the schema of ``table``.

    Move each delivery in as a complete directory so that all its rows land in the same micro-batch.
    """
    return (
        spark.readStream.schema(table.ddl())
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: StreamingJob,
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    num_deliveries: int = 3,
) -> Warehouse:
    """Backfill a streaming job from a landing table and return the updated warehouse.

    Rows are replayed in input order, split into ``num_deliveries`` deliveries of any number of files.
    The job stops after each delivery and restarts using only its persisted state.
    """
    spark = warehouse.spark
    staging_dir = Folder(spark, scratch_folder(spark, "replay"))
    range_conditions = split_id_ranges(df, table.key, num_deliveries)
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(range_conditions)
    )
    writer = (
        repartition_small_input(df, table.key)
        .selectExpr("*", f"CASE {when_clauses} END AS delivery")
        .write.partitionBy("delivery")
    )
    # Allow a concurrent file writer per delivery to avoid sorting by the partition column.
    with changed_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": num_deliveries + 1}
    ):
        writer.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(
            staging_dir.path
        )
    staging_dir.make("landed")
    stream = read_landing_stream(spark, f"{staging_dir.path}/landed", table)
    for index in range(num_deliveries):
        if staging_dir.exists(f"delivery={index}"):
            staging_dir.rename(f"delivery={index}", f"landed/{index}")
        run_available_now(job(warehouse, stream))
    return warehouse
