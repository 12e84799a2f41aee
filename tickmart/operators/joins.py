"""Skew-aware, null-safe and as-of joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.sizing import get_broadcast_threshold, estimated_bytes
from tickmart.session import get_shuffle_partitions

# Salt at most this many of the most frequent keys. No key beyond this limit can hold over 1/2,000 of the rows.
_MAX_HOT_KEYS = 2000
_ROWS_PER_SALT = 32
# Salts are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK, _LEAST_SALTS = 4, 256


def _find_hot_keys(df: DataFrame, key_hash: str) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salts each needs."""
    max_salts = max(
        _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession), _LEAST_SALTS
    )
    return (
        df.groupBy(F.expr(key_hash).alias("_hot_key"))
        .count()
        .filter(f"count > {_ROWS_PER_SALT}")
        .orderBy(F.desc("count"), "_hot_key")
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            "_hot_key", f"least(ceil(count / {_ROWS_PER_SALT}), {max_salts}) AS _salts"
        )
    )


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    as_large_as: DataFrame | None = None,
    as_skewed_as: DataFrame | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    A small table is broadcast. If Spark cannot estimate its size, pass ``as_large_as`` as a size proxy. Array
    columns can be many times larger in memory than on disk, so pass the measured ``table_bytes`` for those.
    Larger tables use a salted join, with one extra pass to find hot keys. That pass scans ``as_skewed_as``
    if given, which helps when it is cheaper to read than ``df``. Rows with hot keys are salted by hashing
    the SQL expression ``spread_by``, and only their lookup rows are replicated for each salt.
    """
    if table_bytes is None:
        table_bytes = estimated_bytes(table if as_large_as is None else as_large_as)
    if table_bytes <= get_broadcast_threshold(table):
        return df.join(F.broadcast(table), list(keys), how)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = F.broadcast(
        _find_hot_keys(df if as_skewed_as is None else as_skewed_as, key_hash)
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.join(hot_keys, F.expr(f"{key_hash} = _hot_key"), "left")
        return with_salt_counts.selectExpr(
            "* EXCEPT (_hot_key, _salts)", f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated_table = add_salt(table, "explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def join_group_stats(
    df: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to its per-group statistics, using null-safe key equality.

    If the groups may be skewed, pass ``spread_by`` to salt the join as in ``skew_aware_join``.
    """
    group_key = f"struct({', '.join(keys)}) AS _group"
    left = df.selectExpr("*", group_key)
    right = group_stats.selectExpr(
        group_key, *[column for column in group_stats.columns if column not in keys]
    )
    joined = (
        skew_aware_join(left, right, ["_group"], spread_by, how)
        if spread_by
        else left.join(right, "_group", how)
    )
    return joined.drop("_group")


def join_as_of(df: DataFrame, history: DataFrame, key: str, time_col: str) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key at or before its ``time_col``.

    Both sides are unioned, sorted once and forward-filled, which avoids join fan-out. Each side must have
    at most one row per key and time, which bounds each window partition by the number of distinct times.
    """
    left_cols, right_cols = (
        [column for column in side.columns if column not in (key, time_col)]
        for side in (df, history)
    )
    timeline = history.selectExpr(
        key, time_col, "0 AS _side", f"struct({', '.join(right_cols)}) AS _latest"
    ).unionByName(df.selectExpr("*", "1 AS _side"), allowMissingColumns=True)
    window_spec = (
        f"PARTITION BY {key} ORDER BY {time_col}, _side ROWS UNBOUNDED PRECEDING"
    )
    forward_filled = timeline.withColumn(
        "_latest", F.expr(f"last(_latest, true) OVER ({window_spec})")
    )
    return forward_filled.filter("_side = 1").select(
        key, time_col, *left_cols, "_latest.*"
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
