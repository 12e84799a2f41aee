"""Searches over sorted arrays and overlapping ranges, with logarithmic cost per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_leading_matches(
    df: DataFrame,
    array_expr: str,
    predicate: Callable[[str], str],
    max_length: int,
    output_col: str,
) -> DataFrame:
    """Count the leading elements of the sorted SQL array ``array_expr`` that satisfy ``predicate``.

    ``predicate`` maps an element's SQL expression to a SQL condition. The binary search is unrolled for arrays of
    up to ``max_length`` elements, so whole-stage codegen can fuse it with the surrounding operators.
    """
    df = df.selectExpr("*", f"0 AS {output_col}")
    for step in (2**power for power in reversed(range(max_length.bit_length()))):
        element = f"get({array_expr}, {output_col} + {step - 1})"
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({predicate(element)}, {step}, 0)")
        )
    return df


def min_over_covering_ranges(ranges: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``(key, place, value)`` with the minimum value among the key's ranges that cover each position.

    Ranges are half-open, ``[first, beyond)``, and must be non-empty and non-negative. Exploding them directly would
    approach a cross join of ranges and positions where many overlap. Instead, as in a segment tree, each range emits
    only its outermost aligned blocks of size 1, 2, 4 and so on, and only each block's minimum is exploded.
    """
    min_value = F.expr(f"min({value}) AS {value}")
    return (
        ranges.selectExpr(
            "*", "explode(sequence(0, length(bin(beyond - first)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "-shiftright(-first, level) AS low",
            "shiftright(beyond, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr(key, value, "level", "explode(array(low, high)) AS block")
        .groupBy(key, "level", "block")
        .agg(min_value)
        .selectExpr(
            key,
            value,
            "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)) AS place",
        )
        .groupBy(key, "place")
        .agg(min_value)
    )
