"""Test the generic operators against brute-force results, on inputs with hot keys, ties and nulls."""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import frame, collect_rows, collect_sorted_rows
from tickmart.operators.components import connected_components
from tickmart.operators.intervals import count_leading_matches, min_over_covering_ranges
from tickmart.operators.joins import (
    join_as_of,
    join_group_stats,
    skew_aware_join,
    union_all,
)
from tickmart.operators.materialize import (
    checkpoint_folder,
    scratch_folder,
    materialize_to_parquet,
    working_tables,
)
from tickmart.operators.neighbours import nearest_neighbours
from tickmart.operators.ordering import (
    split_id_ranges,
    number_rows,
    aggregate_preceding_rows,
    rank_rows,
    with_rolling_min_max,
)
from tickmart.operators.regression import fit_least_squares
from tickmart.operators.selection import first_per_key, last_per_key, top_per_key
from tickmart.session import changed_settings


@pytest.fixture
def skewed(cluster_like):
    """3,000 skewed rows: half share one key, a third share one value, and some keys and values are null."""
    return cluster_like.range(0, 3000, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 600 END AS key",
        "CASE WHEN id % 3 = 0 THEN 50 WHEN id % 11 != 0 THEN pmod(hash(id), 400) - 100 END AS value",
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = frame(
        spark,
        "key int, a int, b int, c string",
        [(None, 1, 2, None), (None, 1, 3, "x"), (None, 2, 1, "y")],
    )
    assert collect_rows(first_per_key(df, ["key"], "a", "b")) == [(None, 1, 2, None)]
    assert collect_rows(first_per_key(df.filter("a = 1"), ["key"], "b")) == [
        (None, 1, 2, None)
    ]
    assert collect_rows(last_per_key(df, ["key"], "a", "b")) == [(None, 2, 1, "y")]


def test_top_per_key_limits_before_shuffle(skewed):
    top_df = top_per_key(skewed, ["key"], "id DESC", 2)
    assert collect_sorted_rows(top_df.filter("key = 0"), "position", "id") == [
        (1, 2998),
        (2, 2996),
    ]
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("table_bytes", "is_salted"), [(None, False), (2**10, False), (2**30, True)]
)
def test_explicit_table_size_overrides_size_estimate(spark, table_bytes, is_salted):
    joined_df = skew_aware_join(
        spark.range(9), spark.range(3), ["id"], "id", "inner", table_bytes=table_bytes
    )
    assert collect_sorted_rows(joined_df) == [(0,), (1,), (2,)]
    assert (
        "_salt" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_salted


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster_like, skewed, how):
    lookup_df = cluster_like.range(300).selectExpr("id AS key", "id * 2 AS found")
    assert collect_sorted_rows(
        skew_aware_join(skewed, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_skew_aware_join_salts_hot_keys_and_broadcasts_only_small_tables(
    spark, cluster_like, skewed
):
    lookup_df = cluster_like.range(300).selectExpr("id AS key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_partition_fraction(skew_aware_join(skewed, lookup_df, ["key"], "id"))
        < 0.35
    )
    plans = [
        skew_aware_join(
            spark.range(5), spark.range(size), ["id"], "id"
        )._jdf.queryExecution()
        for size in (5, 10**9)
    ]
    join_strategies = [
        re.search(r"\w+Join", plan.sparkPlan().toString())[0] for plan in plans
    ]
    assert join_strategies == ["BroadcastHashJoin", "SortMergeJoin"]


def test_working_tables_are_deleted_on_exit_but_materialized_tables_persist(spark):
    with working_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        temp_files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        materialized_df = materialize_to_parquet(temp_df)
    assert temp_files and not any(file.exists() for file in temp_files)
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_join_group_stats_matches_null_keys(skewed):
    joined_df = join_group_stats(skewed, skewed.groupBy("key").count(), ["key"])
    assert collect_sorted_rows(joined_df, "id", "count") == collect_sorted_rows(
        skewed, "id", "count(*) OVER (PARTITION BY key)"
    )


def test_join_as_of_uses_latest_row_even_if_value_is_null(spark):
    df = frame(
        spark,
        "key string, day int, own int",
        [("a", day, -day) for day in (1, 2, 3, 9)] + [("b", 5, 0)],
    )
    history_df = frame(
        spark,
        "key string, day int, value string",
        [("a", 2, "x"), ("a", 4, None), ("c", 1, "y")],
    )
    expected = [
        ("a", 1, -1, None),
        ("a", 2, -2, "x"),
        ("a", 3, -3, "x"),
        ("a", 9, -9, None),
        ("b", 5, 0, None),
    ]
    assert collect_sorted_rows(join_as_of(df, history_df, "key", "day")) == expected


def test_union_all_keeps_duplicates(spark):
    assert collect_sorted_rows(union_all([spark.range(2), spark.range(1)])) == [
        (0,),
        (0,),
        (1,),
    ]


def test_number_rows_is_sequential_across_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("value"), "id"], "number", start=10)
    assert collect_rows(numbered_df, "number", "id") == collect_rows(
        skewed, "row_number() OVER (ORDER BY value DESC, id) + 9", "id"
    )
    assert largest_partition_fraction(numbered_df) < 0.35
    assert number_rows(skewed.filter("id < 0"), ["id"], "number").isEmpty()


def test_rank_rows_matches_rank_window(skewed):
    expected = collect_sorted_rows(
        skewed, "id", "rank() OVER (PARTITION BY key ORDER BY value NULLS LAST)"
    )
    assert (
        collect_sorted_rows(
            rank_rows(skewed, "key", "bigint(value)", "id", "rank"), "id", "rank"
        )
        == expected
    )


def test_rank_rows_avoids_skew_for_single_group_with_many_ties(cluster_like):
    df = cluster_like.range(4000).selectExpr(
        "id", "id div 9999 AS key", "if(id % 4 = 0, id, 7) AS value"
    )
    with changed_settings(cluster_like, {"spark.sql.shuffle.partitions": 16}):
        assert (
            largest_partition_fraction(
                rank_rows(df, "key", "value", "id", "rank").filter("rank > 0")
            )
            < 0.25
        )


@pytest.mark.parametrize(
    ("aggregate", "window"),
    [("max", "max(value) {}"), ("sum", "coalesce(sum(value) {}, 0)")],
)
def test_aggregate_preceding_rows_matches_running_window(skewed, aggregate, window):
    df = skewed.filter("key IS NOT NULL")
    over_clause = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    result_df = aggregate_preceding_rows(
        df, ["key"], "id", "id div 50", aggregate, "value", "earlier"
    )
    assert collect_sorted_rows(result_df, "id", "earlier") == collect_sorted_rows(
        df, "id", window.format(over_clause)
    )
    assert largest_partition_fraction(result_df) < 0.4


@pytest.mark.parametrize("span", [1, 6, 601])
def test_rolling_min_max_matches_sliding_window(skewed, span):
    over_clause = f"OVER (PARTITION BY key ORDER BY id RANGE {span - 1} PRECEDING)"
    result_df = with_rolling_min_max(skewed, "key", "(id - 1000)", span, "value")
    expected = collect_sorted_rows(
        skewed, "id", f"min(value) {over_clause}", f"max(value) {over_clause}"
    )
    assert collect_sorted_rows(result_df, "id", "lowest", "highest") == expected


def test_count_leading_matches_handles_any_array_length(spark):
    cases = [
        (list(range(0, 2 * size, 2)), limit)
        for size in range(9)
        for limit in range(-1, 18)
    ] + [(None, 1)]
    df = frame(spark, "items array<int>, most int", cases)
    result_df = count_leading_matches(
        df, "items", lambda item: f"{item} <= most", 8, "found"
    )
    assert collect_rows(result_df, "found") == [
        (bisect_right(items or [], limit),) for items, limit in cases
    ]


def test_min_over_covering_ranges_matches_brute_force(spark):
    rng = random.Random(2)
    ranges = [
        (min(rng.randrange(60), 30), *sorted(rng.sample(range(70), 2)), value)
        for value in range(120)
    ]
    expected = {
        (key, position): value
        for key, start, end, value in ranges[::-1]
        for position in range(start, end)
    }
    result_df = min_over_covering_ranges(
        frame(spark, "key int, first int, beyond int, value int", ranges),
        "key",
        "value",
    )
    assert {
        (key, position): value for key, position, value in collect_rows(result_df)
    } == expected


def test_split_id_ranges_covers_every_row_once(spark):
    df = spark.range(-3, 2)
    assert [
        value
        for predicate in split_id_ranges(df, "id", 7)
        for (value,) in collect_rows(df.filter(predicate))
    ] == list(range(-3, 2))


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, spoke) for spoke in range(200, 260)],
        (500, 500),
        (700, 701),
        (701, 700),
    ]
    component_by_node = dict(
        collect_rows(
            connected_components(frame(spark, "a int, b int", edges), "a", "b")
        )
    )
    assert component_by_node == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 999], 200
    ) | {701: 700}


@pytest.mark.parametrize("size", [1, 4, 1500])
def test_nearest_neighbours_are_exact(spark, size):
    rng = np.random.default_rng(size)
    points = rng.normal(0, 0.7, (size, 3)).clip(-1, 1).round(2)
    points[: size // 3] = points[0]
    points[-1] = 50
    df = frame(
        spark, "id bigint, point array<double>", list(enumerate(points.tolist()))
    )
    actual = collect_sorted_rows(
        nearest_neighbours(df, 5, points_per_cell=200),
        "id",
        "position",
        "neighbour_id",
        "distance",
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = np.sort(distances, axis=1)[:, : min(5, size - 1)].ravel()
    assert [distance for *_, distance in actual] == pytest.approx(expected)
    assert [
        distances[point_id, neighbour_id] for point_id, _, neighbour_id, _ in actual
    ] == pytest.approx(expected)
    assert len(
        {(point_id, neighbour_id) for point_id, _, neighbour_id, _ in actual}
    ) == len(actual)


def test_least_squares_handles_collinear_and_constant_features(spark):
    df = spark.range(50).selectExpr(
        "sin(id) AS a", "2 * sin(id) AS b", "7D AS c", "cos(id) AS d"
    )
    df = df.selectExpr("*", "3 + 5 * a - d AS y")
    fit = fit_least_squares(df, ["a", "b", "c", "d"], "y")
    assert fit.row_count == 50
    assert collect_rows(df, f"max(abs({fit.prediction} - y))")[0][0] < 1e-9


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "trial").startswith(
        f"{spark.sparkContext.getCheckpointDir()}/trial-"
    )


@pytest.mark.parametrize(
    "in_use", [None, "file:/somewhere/else", "hdfs://cluster/shared/earlier"]
)
def test_session_config_determines_checkpoint_dir(in_use):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": in_use})
    checkpoint_folder(
        SimpleNamespace(
            sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
        )
    )
    is_already_set = in_use == "hdfs://cluster/shared/earlier"
    assert spark_context.setCheckpointDir.call_args_list == (
        [] if is_already_set else [call("hdfs:///shared/")]
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(cluster_session)
