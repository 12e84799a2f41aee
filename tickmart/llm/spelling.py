"""Group a corpus's spelling variants under their canonical forms, using search schemes on FM-indexes.

Two words at edit distance 1 match exactly on the first or second half of the longer word. Each word is therefore
searched twice: one half is matched exactly, and the match is extended across the other half with one error
(Kucherov et al., "Approximate String Matching Using a Bidirectional Index", 2014).

No task indexes the whole vocabulary. The exact half is a blocking key that sends a search and all its candidate
matches to the same shard. For hot keys, such as codes with a common stem, the span that may contain the error is
halved again until the block is small enough or the span is one character wide. This does not drop any pairs. Pairs
are aggregated within each task, which emits only each word's neighbor count and most frequent neighbor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickmart.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from tickmart.llm.text import ascii_lower
from tickmart.operators.joins import skew_aware_join, union_all
from tickmart.operators.materialize import (
    MaterializeFn,
    observe_metrics,
    materialize_to_parquet,
    working_tables,
)
from tickmart.operators.selection import filter_without_pushdown
from tickmart.session import get_shuffle_partitions

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"
# Searches per vectorized batch; each one may branch into a pattern per letter of the alphabet.
_SEARCH_BATCH_SIZE = 2**12
_MATCH_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "form": pa.string(),
        "form_n": pa.int64(),
    }
)


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds and tuning options for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A canonical form must be at least
    ``ratio`` times as frequent as its variant.

    ``shard_letters`` is the approximate number of characters indexed per task, and ``crowd`` is the maximum number of
    words per blocking key before the key is split. Neither affects the result.
    """

    min_length: int = 5
    min_count: int = 3
    ratio: float = 2
    shard_letters: int = 2**19
    crowd: int = 2**13

    def __post_init__(self) -> None:
        if self.ratio <= 1 or self.min_length < 1:
            raise ValueError(
                "min_length must be positive, and ratio above 1 so that forms cannot lead in a circle."
            )


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return ``(doc_id, word)`` for every match of ``pattern`` in the full ``text``, lowercasing ASCII letters.

    Null and empty texts produce no rows. Duplicate rows are each processed, ids may be null, and other columns are
    ignored.
    """
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word"),
    )
    return matches.withColumn("word", ascii_lower("word"))


def _halve_spans(placed: DataFrame) -> DataFrame:
    """Emit a row for each half of a word's span, with a blocking ``key`` that hashes the text outside that half.

    The span ``first:beyond`` is in character offsets of the query word, whose length is ``size``.
    """
    midpoint = "int((first + beyond) div 2)"
    halves_expr = f"stack(2, first, {midpoint}, {midpoint}, beyond) AS (first, beyond)"
    halved = placed.selectExpr("word", "n", "size", halves_expr).where("first < beyond")
    return halved.selectExpr(
        "*",
        "xxhash64(size, first, beyond, left(word, first), right(word, size - beyond)) AS key",
    )


def assign_blocking_keys(
    words: DataFrame, config: VariantConfig, materialize: MaterializeFn
) -> DataFrame:
    """Assign each word the blocking keys of its own searches and of searches by longer words that could match it."""
    with_sizes = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS size"
    )
    pending = _halve_spans(with_sizes.selectExpr("*", "0 AS first", "size AS beyond"))
    finalized = []
    while True:
        hot_keys = (
            pending.where("beyond - first > 1")
            .groupBy("key")
            .count()
            .where(f"count > {config.crowd}")
        )
        hot_keys, metrics = observe_metrics(hot_keys, keys="count(*)")
        hot_keys = materialize(hot_keys)
        if not metrics.get["keys"]:
            return union_all([*finalized, pending])
        flagged = materialize(skew_aware_join(pending, hot_keys, ["key"], "word"))
        finalized.append(flagged.where("count IS NULL").drop("count"))
        pending = _halve_spans(flagged.where("count IS NOT NULL"))


def _search_shard(placed: pa.Table) -> pa.Table:
    """Run a shard's searches and return each matched word's neighbor count and most frequent neighbor."""
    _, key_indices, key_counts = np.unique(
        placed["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    # A blocking key with only one word cannot produce a pair.
    if not len(placed := placed.filter(key_counts[key_indices] > 1)):
        return _MATCH_SCHEMA.empty_table()
    vocabulary = (
        placed.group_by("word", use_threads=False)
        .aggregate([("n", "max")])
        .sort_by("word")
    )
    words = vocabulary["word"].combine_chunks()
    counts = vocabulary["n_max"].to_numpy()
    index = BidirectionalIndex(words)
    by_frequency = np.argsort(-counts, kind="stable")
    ranks = np.argsort(by_frequency)
    best_ranks = np.full(len(words), len(words))
    n_near = np.zeros(len(words), np.int64)

    searches = placed.filter(pc.equal(pc.utf8_length(placed["word"]), placed["size"]))
    word_ids = pc.index_in(searches["word"], words).to_numpy()
    starts, ends, sizes = (
        searches[name].to_numpy() for name in ("first", "beyond", "size")
    )
    for side, search_indices in (
        (RIGHT, np.flatnonzero(starts >= sizes // 2)),
        (LEFT, np.flatnonzero(starts < sizes // 2)),
    ):
        for batch in np.array_split(
            search_indices, len(search_indices) // _SEARCH_BATCH_SIZE + 1
        ):
            pairs = index.search(word_ids[batch], starts[batch], ends[batch], side)
            for source_ids, neighbor_ids in (pairs, pairs[::-1]):
                np.add.at(n_near, source_ids, 1)
                np.minimum.at(best_ranks, source_ids, ranks[neighbor_ids])
    matched = np.flatnonzero(n_near)
    best_neighbors = by_frequency[best_ranks[matched]]
    return pa.table(
        [
            words.take(matched),
            n_near[matched],
            words.take(best_neighbors),
            counts[best_neighbors],
        ],
        schema=_MATCH_SCHEMA,
    )


def _with_canonical_forms(
    words: DataFrame,
    total_chars: int,
    config: VariantConfig,
    materialize: MaterializeFn,
) -> DataFrame:
    # Each word is replicated four times: two lengths times two halves.
    n_shards = max(
        math.ceil(4 * total_chars / config.shard_letters),
        get_shuffle_partitions(words.sparkSession),
    )
    sharded = assign_blocking_keys(words, config, materialize).withColumn(
        "shard", F.pmod("key", F.lit(n_shards))
    )
    matches = sharded.groupBy("shard").applyInArrow(
        _search_shard, from_arrow_schema(_MATCH_SCHEMA)
    )
    by_word = union_all([words, matches]).groupBy("word")
    merged = by_word.agg(
        F.expr("max(n) AS n"),
        F.expr("coalesce(sum(n_near), 0) AS n_near"),
        F.expr("min(if(form IS NULL, NULL, struct(-form_n, form))).form AS form"),
        F.expr("max(form_n) AS form_n"),
    )
    is_frequent = F.col("form_n") >= config.ratio * F.col("n")
    return merged.withColumns(
        {name: F.when(is_frequent, F.col(name)) for name in ("form", "form_n")}
    )


def _resolve_roots(forms: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Return ``(word, root)`` for words that have a form, by pointer jumping: each pass doubles the distance covered."""
    links = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS further")
        joined, metrics = observe_metrics(
            skew_aware_join(links, next_links, ["root"], "word"), moved="count(further)"
        )
        links = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
        if not metrics.get["moved"]:
            return links


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each distinct ``word`` that meets the ``config`` thresholds.

    ``n`` is the word's row count in ``occurrences``, and ``n_near`` is its number of neighbors: words that differ by
    one inserted, deleted or substituted code point. ``form`` is the most frequent neighbor, with ``form_n``
    occurrences, or null if that neighbor is not frequent enough. Ties go to the first in code point order. ``root``
    is the last word in the chain of ``form`` links.

    Null and empty words are dropped, long words are not truncated, and invalid UTF-8 bytes become U+FFFD. Other
    columns are ignored, and empty input gives an empty result.
    """
    sanitized = occurrences.select(F.make_valid_utf8("word").alias("word"))
    long_enough = filter_without_pushdown(
        sanitized, f"length(word) >= {config.min_length}"
    )
    word_counts = long_enough.groupBy("word").agg(F.expr("count(*) AS n"))
    words, metrics = observe_metrics(
        word_counts.where(f"n >= {config.min_count}"),
        letters="coalesce(sum(length(word) + 1), 0)",
    )
    with working_tables(occurrences.sparkSession) as materialize:
        words = materialize(words)
        forms = materialize(
            _with_canonical_forms(words, metrics.get["letters"], config, materialize)
        )
        with_roots = forms.join(_resolve_roots(forms, materialize), "word", "left")
        return materialize_to_parquet(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )
