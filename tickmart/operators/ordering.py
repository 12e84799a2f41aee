"""Row numbers, ranks and running aggregates that avoid a window over a whole table or a whole skewed key.

Each operator splits the sort order into ranges, processes the ranges in parallel, and adjusts each
one using a small summary of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.operators.intervals import count_leading_matches
from tickmart.operators.joins import join_group_stats
from tickmart.operators.materialize import materialize, materialize_measured
from tickmart.operators.sizing import broadcast_if_few_rows
from tickmart.session import get_shuffle_partitions

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_MAX_LONG = 2**63 - 1
_MIN_BANDS, _MAX_BANDS = 16, 4096


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers beginning at ``start``.

    The sorted rows are materialized, so the numbers are stable across repeated reads.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({output_col}, {_ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{partition_offset} + ({output_col} & {2**_ROW_BITS - 1})")
    )


def _plan_bands(df: DataFrame, key: str) -> tuple[int, list[int]]:
    """Return the band count that spreads the largest group over its share of tasks, and the ``_value`` boundaries.

    Both are estimated from sketches in a single pass. They affect only load balancing, never the ranks.
    """
    max_bands = min(
        max(4 * get_shuffle_partitions(df.sparkSession), _MIN_BANDS), _MAX_BANDS
    )
    percentiles = ", ".join(f"{band / max_bands}D" for band in range(1, max_bands))
    row_count, max_group_size, quantiles = df.selectExpr(
        "greatest(count(*), 1)",
        f"coalesce(get(approx_top_k(xxhash64({key}), 1), 0).count, 0)",
        f"percentile_approx(_value, array({percentiles}), {max_bands * 10})",
    ).first()
    stride = max_bands // min(
        max(max_bands * max_group_size // row_count, _MIN_BANDS), max_bands
    )
    return max_bands // stride, sorted(
        {*(quantiles or [])[stride - 1 :: stride], _MAX_LONG}
    )


def _with_band(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add ``_band``: twice the number of ``boundaries`` below ``_value``, plus 1 if ``_value`` equals a boundary."""
    boundaries_sql = f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    df = count_leading_matches(
        df,
        boundaries_sql,
        lambda boundary: f"{boundary} < _value",
        len(boundaries),
        "_below",
    )
    return df.selectExpr(
        "* EXCEPT (_below)",
        f"_below * 2 + if(get({boundaries_sql}, _below) = _value, 1, 0) AS _band",
    )


def _assign_pieces_to_tasks(
    bucketed_df: DataFrame, key: str, num_bands: int, num_tasks: int
) -> DataFrame:
    """Return the rank offset (``_ahead``) and ``_task`` for each key and salted band (``_piece``).

    The offset is the key's row count in preceding bands. Tasks get contiguous, roughly equal shares of the rows.
    """
    preceding_bands = f"PARTITION BY {key} ORDER BY _piece div {num_bands} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    rows_before = f"sum(count) OVER (ORDER BY {key} DESC, _piece) - count"
    counts = bucketed_df.groupBy(key, "_piece").count()
    return counts.selectExpr(
        "*", f"int(({rows_before}) * {num_tasks} div sum(count) OVER ()) AS _task"
    ).selectExpr(
        key,
        "_piece",
        "_task",
        f"coalesce(sum(count) OVER ({preceding_bands}), 0) AS _ahead",
    )


def rank_rows(
    df: DataFrame, key: str, value_expr: str, salt_col: str, output_col: str
) -> DataFrame:
    """Rank the rows of each key by the integer SQL expression ``value_expr``, ascending with nulls last.

    Ties share a rank and leave a gap (1, 1, 3). Each group is split into quantile bands that are ranked
    independently. A value frequent enough to fill a task is itself a quantile and gets its own band.
    All rows in that band tie, so they can safely be salted by ``salt_col``.

    The input is read three times and shuffled once. Output is sorted by key descending, then by rank. Planning
    runs in a single task, so the key must have low cardinality relative to the row count (e.g. date or industry).
    """
    with_value_df = df.selectExpr("*", f"coalesce({value_expr}, {_MAX_LONG}) AS _value")
    num_bands, boundaries = _plan_bands(with_value_df, key)
    salt = f"if(_band % 2 = 1, pmod(xxhash64({salt_col}), {num_bands}), 0)"
    bucketed_df = _with_band(with_value_df, boundaries).selectExpr(
        *with_value_df.columns, f"coalesce(_band * {num_bands}L + {salt}, 0) AS _piece"
    )
    num_tasks = get_shuffle_partitions(df.sparkSession)
    assignments, metrics = materialize_measured(
        _assign_pieces_to_tasks(bucketed_df, key, num_bands, num_tasks),
        row_count="count(*)",
    )
    rank = f"_ahead + rank() OVER (PARTITION BY _task, {key}, _piece ORDER BY _value)"
    return (
        join_group_stats(
            bucketed_df, broadcast_if_few_rows(assignments, **metrics), [key, "_piece"]
        )
        .repartitionById(num_tasks, "_task")
        .selectExpr(*df.columns, f"{rank} AS {output_col}")
        .sortWithinPartitions(F.desc(key), output_col)
    )


_COMBINE_SQL = {"max": "greatest({}, {})", "sum": "coalesce({}, 0) + coalesce({}, 0)"}


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk_expr: str,
    agg_func: str,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the running ``max`` or ``sum`` of ``value_expr`` per key, excluding the current row.

    ``order_by`` is a SQL ordering with no ties. ``chunk_expr`` is a SQL expression that is non-decreasing in
    that order and has a bounded number of rows per value, such as a unique ID divided by a constant. Keys and
    chunks must not be null.
    """
    key_list = ", ".join(keys)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    chunked_df = df.selectExpr("*", f"{chunk_expr} AS _chunk")
    preceding_chunks_agg = f"{agg_func}(_total) OVER (PARTITION BY {key_list} ORDER BY _chunk {preceding_frame})"
    prefix_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(F.expr(f"{agg_func}({value_expr}) AS _total"))
        .selectExpr(*keys, "_chunk", f"{preceding_chunks_agg} AS _carried")
    )
    within_chunk_agg = f"{agg_func}({value_expr}) OVER (PARTITION BY {key_list}, _chunk ORDER BY {order_by} {preceding_frame})"
    combined_agg = _COMBINE_SQL[agg_func].format("_carried", within_chunk_agg)
    return chunked_df.join(prefix_df, [*keys, "_chunk"]).selectExpr(
        *df.columns, f"{combined_agg} AS {output_col}"
    )


def with_rolling_min_max(
    df: DataFrame, key: str, time_expr: str, window_size: int, value_expr: str
) -> DataFrame:
    """Add ``lowest`` and ``highest``: each key's min and max ``value_expr`` over the last ``window_size`` time units.

    A sliding window would rescan its frame for every row. Instead, time is split into blocks of ``window_size``,
    so each window is a prefix of its own block plus a suffix of the previous one, and both are running
    aggregates. ``time_expr`` is an integer SQL expression that must be unique within each key.
    """
    blocked_df = df.selectExpr(
        "*",
        f"floor({time_expr} / {window_size}) AS _block",
        f"pmod({time_expr}, {window_size}) AS _offset",
    )
    prefix_window = (
        f"PARTITION BY {key}, _block ORDER BY _offset ROWS UNBOUNDED PRECEDING"
    )
    prefix_df = blocked_df.selectExpr(
        "*",
        f"min({value_expr}) OVER ({prefix_window}) AS _low",
        f"max({value_expr}) OVER ({prefix_window}) AS _high",
    )
    suffix_window = f"PARTITION BY {key}, _borrower ORDER BY _offset DESC, _lent ROWS UNBOUNDED PRECEDING"
    previous_block_value = f"if(_lent = 1, {value_expr}, NULL)"
    return (
        prefix_df.selectExpr("*", "explode(array(0, 1)) AS _lent")
        .selectExpr("*", "_block + _lent AS _borrower")
        .selectExpr(
            *df.columns,
            "_lent",
            f"least(_low, min({previous_block_value}) OVER ({suffix_window})) AS lowest",
            f"greatest(_high, max({previous_block_value}) OVER ({suffix_window})) AS highest",
        )
        .filter("_lent = 0")
        .drop("_lent")
    )


def split_id_ranges(df: DataFrame, id_col: str, num_ranges: int) -> list[str]:
    """Return SQL predicates that split an integer column's values into ``num_ranges`` contiguous ranges."""
    min_id, max_id = df.selectExpr(
        f"coalesce(min({id_col}), 0)", f"coalesce(max({id_col}), 0)"
    ).first()
    boundaries = [
        min_id + (max_id - min_id + 1) * index // num_ranges
        for index in range(num_ranges + 1)
    ]
    return [
        f"{id_col} BETWEEN {start} AND {next_start - 1}"
        for start, next_start in pairwise(boundaries)
    ]
