"""Mix sources to target weights with exact token counts. Everything runs in the JVM.

Each document gets a deterministic pseudo-random key. A source is included in full for as many epochs as its
budget allows, and then in key order until the budget is met. The running total in that order is a distributed
prefix sum: the key space is split into ranges, and each range is sorted independently and offset by the total
of the preceding ranges. This spreads a huge source over many window partitions, one per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.text import leading_words, unpack_row, pack_row, word_count
from tickmart.operators.materialize import materialize_to_parquet
from tickmart.operators.ordering import number_rows
from tickmart.session import get_shuffle_partitions

_RANGES_PER_TASK = 8


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, null last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place", start=0
    )
    return sources.select(
        "source",
        F.lit([*map(float, weights)])[F.col("place") % len(weights)].alias("weight"),
    )


def _source_target_size(sources: DataFrame, share: float, max_epochs: float) -> Column:
    """Return each source's weighted token target, redistributing the excess of capped sources to the others."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(cap, weight * tokens_per_weight)
        tokens_per_weight = (
            share * total_tokens - (capped_tokens or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _plan_ranges(
    ranges: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each key range's token offset in its source (``ahead``), with the source's size, target and budget."""
    max_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.expr("double(max(weight)) AS weight")
    )
    sizes = ranges.groupBy("origin").agg(F.expr("sum(size) AS source_size"))
    sources = materialize_to_parquet(
        sizes.join(max_weights, "origin", "left").withColumn(
            "weight", F.expr("greatest(weight, 0D)")
        )
    )
    budget = F.least(
        F.round("target").cast("long"), F.floor(F.col("source_size") * max_epochs)
    )
    budgets = sources.withColumn(
        "target", _source_target_size(sources, share, max_epochs)
    ).withColumn("budget", budget)
    offset_expr = (
        "sum(size) OVER (PARTITION BY origin ORDER BY key_range) - size AS ahead"
    )
    return materialize_to_parquet(
        ranges.selectExpr("origin", "key_range", offset_expr).join(budgets, "origin")
    )


def allocate_tokens(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's allocated token count (``taken``), along with its ``size``, ``source_size`` and ``target``.

    ``weights`` has ``source`` and ``weight`` columns. The targets sum to ``share`` of all tokens, subject to no
    source being repeated more than ``max_epochs`` times. Each source contributes exactly its rounded target.

    A null source is treated like any other. A source without a positive weight contributes nothing, and one with
    several weights uses the largest. A null or negative size is treated as 0. Duplicate rows and rows with null
    ids are counted separately; rows with the same id and size are interchangeable. The new columns overwrite
    existing columns of the same name, and empty input gives an empty result.
    """
    range_bits = (
        _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    sized = docs.select(
        pack_row(),
        "doc_id",
        F.struct("source").alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "size"))
    keyed = keyed.withColumn("key_range", F.shiftright("key", 64 - range_bits))
    ranges = materialize_to_parquet(
        keyed.groupBy("origin", "key_range").agg(F.expr("sum(size) AS size"))
    )

    range_window = "PARTITION BY origin, key_range ORDER BY key, doc_id, size ROWS UNBOUNDED PRECEDING"
    with_offsets = keyed.join(
        _plan_ranges(ranges, weights, share, max_epochs), ["origin", "key_range"]
    )
    with_offsets = with_offsets.withColumn(
        "ahead", F.expr(f"ahead + sum(size) OVER ({range_window}) - size")
    )
    taken_expr = "if(size = 0, 0, budget div source_size * size + greatest(0, least(size, budget % source_size - ahead)))"
    return unpack_row(
        with_offsets,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.expr(taken_expr),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix that ``allocate_tokens`` plans by word count, with one row per document and 1-based ``epoch``.

    The document that exhausts a source's budget is truncated after the last word that fits. Null and blank texts
    contribute nothing and are dropped. All columns are preserved, but an existing ``epoch`` column is overwritten.
    """
    packed = docs.select("doc_id", "source", pack_row())
    allocated = allocate_tokens(
        packed, weights, word_count("row.text"), share, max_epochs, seed
    ).filter("taken > 0")
    exploded = allocated.selectExpr(
        "*", "explode(sequence(1, int(ceil(taken / size)))) AS epoch"
    )
    remaining = F.expr("taken - (epoch - 1) * size")
    text = F.when(
        remaining < F.col("size"), leading_words("row.text", remaining)
    ).otherwise(F.col("row.text"))
    return unpack_row(exploded, text=text, epoch=F.col("epoch"))
