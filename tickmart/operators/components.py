"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n nodes needs about log n iterations, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import (
    MaterializeFn,
    observe_metrics,
    materialize_to_parquet,
    working_tables,
)
from tickmart.operators.sizing import row_count_fits_broadcast

_POINTER_JUMPS_PER_PASS = 3


def _with_lowest_parent(
    df: DataFrame, join_key: str, links: DataFrame, is_small: bool
) -> DataFrame:
    """Add ``lowest``, the minimum parent in ``links`` of each ``join_key`` node. High-degree nodes are salted."""
    min_parents = links.groupBy(F.col("node").alias(join_key)).agg(
        F.expr("min(parent) AS lowest")
    )
    if is_small:
        return df.join(F.broadcast(min_parents), join_key, "left")
    return skew_aware_join(
        df, min_parents, [join_key], "node, parent", as_skewed_as=links
    )


def _large_star(links: DataFrame, is_small: bool) -> DataFrame:
    """Advance each edge along minimum parents, with several pointer jumps per call to save iterations."""
    updated_links = links
    for _ in range(_POINTER_JUMPS_PER_PASS):
        updated_links = _with_lowest_parent(updated_links, "parent", links, is_small)
        updated_links = updated_links.selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
    return updated_links


def _small_star(links: DataFrame, is_small: bool) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    return (
        _with_lowest_parent(links, "node", links, is_small)
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = links.selectExpr("stack(2, node, 1, parent, 0) AS (node, has_parent)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("max(has_parent) = 1 AND count(*) > 1 AS is_open")
    )
    return node_status.filter("is_open").isEmpty()


def _materialize_edges(
    links: DataFrame, materialize_fn: MaterializeFn
) -> tuple[DataFrame, bool]:
    """Write the edges to a table, and return it with whether it is small enough to broadcast and avoid shuffles.

    A checkpoint would carry Spark's size estimate across iterations, and every join multiplies that estimate.
    """
    links, observation = observe_metrics(links, count="count(*)")
    links = materialize_fn(links)
    return (
        (links.coalesce(1), True)
        if row_count_fits_broadcast(links, observation.get["count"])
        else (links, False)
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` pairs. Each component's smallest node is its ID and has no row of its own."""
    links = edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    with working_tables(edges.sparkSession) as materialize_fn:
        links, is_small = _materialize_edges(links.distinct(), materialize_fn)
        while not _has_converged(links):
            for step in (_large_star, _small_star):
                links, is_small = _materialize_edges(
                    step(links, is_small), materialize_fn
                )
        return materialize_to_parquet(links.withColumnRenamed("parent", "component"))
