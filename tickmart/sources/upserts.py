"""Upserts and compaction for partitioned tables, at a cost proportional to the changed data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from tickmart.operators.joins import union_all
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.sizing import broadcast_if_few_rows
from tickmart.schema import Table
from tickmart.sources.storage import Folder
from tickmart.sources.warehouse import Warehouse

# Maximum number of writes a partition can accumulate before the small ones are compacted.
MOST_WRITES = 16


def materialize_with_partitions(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` and return them with the partitions of ``table`` they belong to."""
    rows, metrics = materialize_measured(
        rows, partitions=f"collect_set({warehouse.partition_sql(table)})"
    )
    return rows, metrics["partitions"]


def overwrite_keys(
    warehouse: Warehouse, table: Table, keys: Sequence[str], rows: DataFrame
) -> None:
    """Upsert ``rows``, which must be unique by key, by rewriting their partitions. Use when nearly all keys exist."""
    rows, partitions = materialize_with_partitions(
        warehouse, table, rows.select(*table.columns)
    )
    if partitions:
        unchanged = warehouse.read(table, partitions).join(
            rows, list(keys), "left_anti"
        )
        warehouse.replace(table, union_all([rows, unchanged]), partitions)


def upsert(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    rows: DataFrame,
    replaces: str = "true",
    remake: Callable[[Collection[int]], DataFrame] | None = None,
) -> int:
    """Upsert ``rows``, which must be unique by key, and return the number of rows inserted or updated.

    New keys are appended. An existing row is updated if it differs and the SQL condition ``replaces`` is true. The
    condition can refer to the existing row as the struct ``held``. Only partitions with updates are rewritten.

    A derived table can skip both joins against its existing rows: ``rows`` may already include ``held``, and ``remake``
    may return the full new contents of the changed partitions, already shuffled with ``Warehouse.gather``.
    """
    row_struct = f"struct({', '.join(table.columns)})"
    partition_sql = warehouse.partition_sql(table)
    if "held" not in rows.columns:
        rows, partitions = materialize_with_partitions(
            warehouse, table, rows.select(*table.columns)
        )
        rows = rows.join(
            warehouse.read(table, partitions).selectExpr(
                *keys, f"{row_struct} AS held"
            ),
            list(keys),
            "left",
        )
    changed = rows.filter(f"held IS NULL OR NOT held <=> {row_struct} AND ({replaces})")
    if remake:
        if counts := dict(
            changed.selectExpr(f"{partition_sql} AS place")
            .groupBy("place")
            .count()
            .collect()
        ):
            warehouse.replace(
                table, remake(counts.keys()), counts.keys(), gathered=True
            )
        return sum(counts.values())
    changed, metrics = materialize_measured(
        changed.selectExpr(*table.columns, "held IS NOT NULL AS is_held"),
        changed="count(*)",
        replacing="count_if(is_held)",
        rewritten=f"collect_set(if(is_held, {partition_sql}, NULL))",
    )
    if metrics["changed"]:
        updated_keys = broadcast_if_few_rows(
            changed.filter("is_held").select(*keys), metrics["replacing"]
        )
        unchanged = warehouse.read(table, metrics["rewritten"]).join(
            updated_keys, list(keys), "left_anti"
        )
        warehouse.replace(table, union_all([changed, unchanged]), metrics["rewritten"])
    return metrics["changed"]


def compact_small_writes(warehouse: Warehouse, table: Table) -> None:
    """Compact the newest folders into one in each partition that has more than ``MOST_WRITES`` folders.

    An older folder is skipped while it is larger than all newer ones combined, so a row is copied only when its folder
    at least doubles in size. This limits both file listing and write amplification for long-running streams.
    """
    folders_to_compact = []
    for folders in warehouse.folders_by_partition(table).values():
        if len(folders) > MOST_WRITES:
            sizes = [
                Folder(warehouse.spark, f"{warehouse.root}/{folder}").size()
                for folder in folders
            ]
            eligible_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            folders_to_compact += folders[next(eligible_indices, len(folders)) :]
    if folders_to_compact:
        warehouse.rewrite(table, folders_to_compact)
