"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

The space is partitioned into cells with roughly equal point counts. The first pass computes an upper bound on
each point's search radius from its own cell. The second replicates the point to only the cells within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.joins import join_group_stats
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.selection import top_per_key
from tickmart.session import get_shuffle_partitions

POINTS_PER_CELL = 50_000
# Cell boundaries are fitted on a sample of at most about ``_MAX_CELLS * _SAMPLE_PER_CELL`` points.
_MAX_CELLS = 16_384
_SAMPLE_PER_CELL = 64
_POINTS_PER_BLOCK = 128


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree in heap order: node i has children 2i and 2i + 1, and its leaves are the cells."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_cells: float, min_leaf_size: int) -> _KDTree:
        """Split ``points`` at medians into ``num_cells`` cells, keeping at least ``min_leaf_size`` points per side."""
        depth = math.ceil(math.log2(max(num_cells, 1)))
        axes = np.zeros(2**depth, dtype=int)
        cuts = np.full(2**depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points) >= 2 * min_leaf_size:
                medians = np.median(node_points, axis=0)
                candidate_cuts = np.stack([medians, np.nextafter(medians, -np.inf)])
                left_counts = (node_points <= candidate_cuts[:, None]).sum(axis=1)
                smaller_side = np.minimum(left_counts, len(node_points) - left_counts)
                scores = np.where(
                    smaller_side >= min_leaf_size,
                    smaller_side * node_points.std(axis=0),
                    0,
                )
                cut_index, axis = np.unravel_index(scores.argmax(), scores.shape)
                if scores[cut_index, axis] > 0:
                    axes[node], cuts[node] = axis, candidate_cuts[cut_index, axis]
            is_left = node_points[:, axes[node]] <= cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[is_left],
                node_points[~is_left],
            )
        return cls(depth, axes, cuts)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell that contains each point."""
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indexes and the cells that may lie within each point's search radius."""
        indexes = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            offsets = points[indexes, self.axes[nodes]] - self.cuts[nodes]
            left = offsets <= radii[indexes]
            right = offsets > -radii[indexes]
            indexes = np.concatenate([indexes[left], indexes[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return indexes, nodes


def _find_k_nearest(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and distances of the ``k`` nearest targets for each query."""
    squared_distances = sum(
        (queries[:, [axis]] - targets[:, axis]) ** 2 for axis in range(queries.shape[1])
    )
    indexes = np.argpartition(squared_distances, min(k, len(targets)) - 1, axis=1)[
        :, :k
    ]
    return indexes, np.sqrt(np.take_along_axis(squared_distances, indexes, axis=1))


def _replicate_to_candidate_cells(
    cell_pdf: pd.DataFrame, tree: _KDTree, k: int
) -> pd.DataFrame:
    """Replicate the points of one cell to every cell that could contain one of their ``k`` nearest neighbours."""
    points = np.stack(cell_pdf["point"])
    radii = np.full(len(points), np.finfo(float).max)
    if len(points) >= k:
        num_blocks = max(len(points) // max(_POINTS_PER_BLOCK, k), 1)
        for block in np.array_split(
            np.argsort(_KDTree.fit(points, num_blocks, 1).home(points)), num_blocks
        ):
            radii[block] = _find_k_nearest(points[block], points[block], k)[1].max(
                axis=1
            ) * (1 + 1e-9)
    indexes, cell_ids = tree.within(points, radii)
    replicas = cell_pdf.iloc[indexes]
    return replicas.assign(
        is_home=replicas["cell"].to_numpy() == cell_ids,
        cell=cell_ids,
        reach=radii[indexes],
    )


def _search_cell(query_pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each point replicated to a cell, find the ``k`` nearest among the cell's own points."""
    target_pdf = query_pdf[query_pdf["is_home"]]
    if target_pdf.empty:
        return pd.DataFrame(columns=["point", "ids", "distance"])
    queries = np.stack(query_pdf["point"])
    targets = np.stack(target_pdf["point"])
    radii = query_pdf["reach"].to_numpy()
    block_tree = _KDTree.fit(targets, len(targets) / _POINTS_PER_BLOCK, 1)
    indexes_by_block = target_pdf.groupby(block_tree.home(targets)).indices
    indexes, block_ids = block_tree.within(queries, radii)
    matches = []
    for block, query_indexes in pd.Series(indexes).groupby(block_ids):
        query_indexes = query_indexes.to_numpy()
        block_points = targets[indexes_by_block[block]]
        bbox_offsets = queries[query_indexes] - queries[query_indexes].clip(
            block_points.min(axis=0), block_points.max(axis=0)
        )
        query_indexes = query_indexes[
            np.linalg.norm(bbox_offsets, axis=1) <= radii[query_indexes]
        ]
        nearest, distances = _find_k_nearest(queries[query_indexes], block_points, k)
        row, column = np.nonzero(distances <= radii[query_indexes, None])
        matches.append(
            (
                query_indexes[row],
                indexes_by_block[block][nearest[row, column]],
                distances[row, column],
            )
        )
    pairs = pd.DataFrame(
        dict(zip(["query", "target", "distance"], map(np.concatenate, zip(*matches))))
    )
    top_k = pairs.sort_values("distance").groupby("query").head(k)
    return pd.DataFrame(
        {
            "point": query_pdf["point"].to_numpy()[top_k["query"]],
            "ids": target_pdf["ids"].to_numpy()[top_k["target"]],
            "distance": top_k["distance"].to_numpy(),
        }
    )


def nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by Euclidean distance, returning one row per neighbour.

    ``points`` must have a unique bigint ``id`` and a ``point`` array of doubles, and is read twice. The result
    adds ``position``, ``neighbour_id`` and ``distance``. Identical points are deduplicated for the search.
    """
    k_with_self = k + 1
    distinct_points, metrics = materialize_measured(
        top_per_key(points.select("point", "id"), ["point"], "id", k_with_self)
        .groupBy("point")
        .agg(F.expr("collect_list(id) AS ids")),
        places="count(*)",
        dimensions="coalesce(max(size(point)), 1)",
    )
    num_cells = min(
        max(
            metrics["places"] / points_per_cell,
            get_shuffle_partitions(points.sparkSession),
        ),
        _MAX_CELLS,
    )
    fraction = min(num_cells * _SAMPLE_PER_CELL / max(metrics["places"], 1), 1.0)
    sample = (
        distinct_points.select("point")
        .sample(fraction, seed=0)
        .toArrow()["point"]
        .combine_chunks()
    )
    tree = _KDTree.fit(
        sample.flatten().to_numpy().reshape(-1, metrics["dimensions"]),
        num_cells,
        k_with_self,
    )

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.assign(cell=tree.home(np.stack(batch["point"]))) for batch in batches
        )

    cell_schema = "point array<double>, ids array<bigint>, cell int"
    # Cells are small but compute-heavy, so set the partition count explicitly instead of letting data size decide.
    candidates = (
        distinct_points.mapInPandas(assign_cells, cell_schema)
        .repartition(2**tree.depth, "cell")
        .groupBy("cell")
        .applyInPandas(
            lambda pdf: _replicate_to_candidate_cells(pdf, tree, k_with_self),
            f"{cell_schema}, is_home boolean, reach double",
        )
        .repartition(2**tree.depth, "cell")
        .groupBy("cell")
        .applyInPandas(
            lambda pdf: _search_cell(pdf, k_with_self),
            "point array<double>, ids array<bigint>, distance double",
        )
        .selectExpr("point", "distance", "explode(ids) AS neighbour_id")
    )
    nearest = (
        top_per_key(candidates, ["point"], "distance, neighbour_id", k_with_self)
        .groupBy("point")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance, neighbour_id))) AS _closest"
            )
        )
    )
    neighbours_sql = f"slice(filter(_closest, near -> near.neighbour_id != id), 1, {k})"
    return (
        join_group_stats(points, nearest, ["point"], spread_by="id")
        .selectExpr(*points.columns, f"posexplode({neighbours_sql}) AS (_place, _near)")
        .selectExpr(
            *points.columns,
            "_place + 1 AS position",
            "_near.neighbour_id",
            "_near.distance",
        )
    )
