"""Remove passages that appear in an earlier document, using prefix-partitioned, word-level suffix trees.

1. Only suffixes that can begin a maximal repeat are inserted: those whose first window occurs elsewhere
   after a different word. Each is truncated where its windows stop repeating or the next such suffix begins,
   so their total size is close to that of the repeated text. Long repeats are also split every few hundred
   words, at content-defined anchor windows.
2. Identical suffixes are deduplicated into one leaf, assigned to the earliest document that contains it. The
   whole suffix is removed from the other documents.
3. Prefixes are extended word by word until the leaves under each fit in memory, and small subtrees share
   a task, as in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).
4. Each task builds its subtrees bottom-up from the sorted leaves. An internal node at least one window deep is
   a repeat, and its words are removed from every leaf below it that is not in the earliest document.

A window hash collision can add a suffix but never drop one. The trees compare the actual words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays, census
from tickmart.llm.text import row_key, unpack_row, pack_row
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import materialize_to_parquet, working_tables
from tickmart.session import get_shuffle_partitions

# Log2 of the approximate count at which a window becomes its own suffix, which limits distinct suffixes per prefix.
_FREQUENT_WINDOW_MARK = 11
# Prefixes are hash-partitioned, so each group needs many of them for the groups to be balanced.
_PREFIXES_PER_GROUP = 64
_MAX_HEAVY_PREFIXES = 2**20
# Expected bytes of suffix text sampled for a prefix at the heavy-prefix threshold.
_SAMPLED_BYTES = 2**13
_DEDUP_CACHE_BYTES = 2**24
_SUFFIX_DDL = (
    "row_key string, doc_id long, starts array<long>, length long, words binary"
)
_SUFFIX_TYPE = pa.struct(
    {
        "row_key": pa.string(),
        "doc_id": pa.int64(),
        "starts": pa.list_(pa.int64()),
        "length": pa.int64(),
        "words": pa.binary(),
    }
)
_LEAF_DDL = "digest binary, earliest long, depth long"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
_SPANS_DDL = "array<struct<start: long, length: long>>"

Span = tuple[int, int]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``(start, length)`` spans. The input must be sorted."""
    merged: list[list[int]] = []
    for start, length in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    return [(start, end - start) for start, end in merged]


def _suffix_bounds(marks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word offsets of each suffix to insert into the trees."""
    padded = np.concatenate([[0], marks, [0]])
    before, after = padded[:-1], padded[1:]
    is_isolated = (padded == 0) | (
        padded & census.FREQUENCY_MASK >= _FREQUENT_WINDOW_MARK
    )
    is_boundary = (
        is_isolated[:-1]
        | is_isolated[1:]
        | (after & (census.LEFT_DIVERSE_FLAG | census.ANCHOR_FLAG) > 0)
    )
    return (
        np.flatnonzero(is_boundary & (after > 0)),
        np.flatnonzero(is_boundary & (before > 0)) + window - 1,
    )


def _distinct_suffixes(
    text: bytes, marks: bytes, window: int
) -> dict[bytes, list[int]]:
    """Map a document's distinct suffixes, with one space after each word, to their starting word offsets."""
    normalized = b" ".join(text.split()) + b" "
    byte_offsets = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20) + 1]
    )
    starts, ends = _suffix_bounds(np.frombuffer(marks, np.uint8), window)
    suffixes = defaultdict(list)
    for start, byte_start, byte_end in zip(
        starts.tolist(), byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
    ):
        suffixes[normalized[byte_start:byte_end]].append(start)
    return suffixes


def _emit_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes of documents with marked windows, deduplicating on the map side.

    Identical suffixes share a leaf, so each task caches the suffixes it has emitted. A suffix already cached for an
    earlier document is a known repeat, and is emitted as a span with null ``words``.
    """
    earliest_doc_ids: dict[bytes, int] = {}
    for block in arrays.iter_blocks(batches, "text"):
        if sum(map(len, earliest_doc_ids)) > _DEDUP_CACHE_BYTES:
            earliest_doc_ids.clear()
        rows = []
        for document in block.sort_by("doc_id").to_pylist():
            key, doc_id, known_repeats = document["row_key"], document["doc_id"], []
            for suffix, starts in _distinct_suffixes(
                document["text"], document["marks"], window
            ).items():
                length = suffix.count(b" ")
                if earliest_doc_ids.get(suffix, doc_id) < doc_id:
                    known_repeats += [(start, length) for start in starts]
                else:
                    earliest_doc_ids[suffix] = doc_id
                    rows.append((key, doc_id, starts, length, suffix))
            rows += [
                (key, doc_id, [start], length, None)
                for start, length in _merge_spans(sorted(known_repeats))
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _SUFFIX_TYPE))


def _prefix_hashes(longest: int) -> Column:
    words = F.col("words").cast("string")
    return F.array(
        *[
            F.xxhash64(F.substring_index(words, " ", length))
            for length in range(1, longest + 1)
        ]
    )


def _find_heavy_prefixes(
    suffixes: DataFrame, window: int, max_bytes: float
) -> tuple[np.ndarray, int]:
    """Return the sorted hashes of the heavy prefixes, and the word count of the longest one.

    A prefix is heavy if it is shorter than ``window`` and its suffixes total more than an estimated ``max_bytes``.
    """
    fraction = min(_SAMPLED_BYTES / max_bytes, 1.0)
    sample = suffixes.sample(fraction, seed=0).select(
        "words", F.posexplode(_prefix_hashes(window)).alias("last", "hash")
    )
    prefix_sizes = (
        sample.filter(f"last + 1 < {window}")
        .groupBy("last", "hash")
        .agg(F.expr("sum(length(words)) AS size"))
    )
    ranked = prefix_sizes.filter(F.col("size") > fraction * max_bytes).orderBy(
        F.desc("size"), "last", "hash"
    )
    heavy_prefixes = ranked.limit(_MAX_HEAVY_PREFIXES).toArrow()
    return (
        np.sort(heavy_prefixes["hash"].to_numpy()),
        int(heavy_prefixes["last"].to_numpy().max(initial=-1)) + 1,
    )


def partition_by_prefix(
    suffixes: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    """Add ``prefix``, the hash of each suffix's shortest non-heavy prefix, and ``group``, its hash partition.

    No prefix is longer than a window, so every node at least a window deep lies within one subtree. Prefix sizes
    are estimated from a sample, which affects only how balanced the groups are.
    """
    spark = suffixes.sparkSession
    total_bytes = suffixes.selectExpr("coalesce(sum(length(words)), 0)").first()[0]
    n_groups = max(math.ceil(total_bytes / group_bytes), get_shuffle_partitions(spark))
    heavy_hashes, longest = _find_heavy_prefixes(
        suffixes, window, group_bytes / _PREFIXES_PER_GROUP
    )
    heavy_broadcast = spark.sparkContext.broadcast(heavy_hashes)

    def assign_groups(prefixes: pa.ListArray) -> list[np.ndarray]:
        hashes = prefixes.flatten().to_numpy().reshape(-1, longest + 1)
        is_heavy = np.searchsorted(
            heavy_broadcast.value, hashes, "right"
        ) > np.searchsorted(heavy_broadcast.value, hashes)
        partition_keys = hashes[np.arange(len(hashes)), is_heavy.argmin(axis=1)]
        return [partition_keys, partition_keys % n_groups]

    hashed = suffixes.withColumn("prefixes", _prefix_hashes(longest + 1))
    return arrays.with_computed_columns(
        hashed, "prefixes", "prefix long, group long", assign_groups
    )


@dataclass
class _SuffixTreeNode:
    """A node on the tree's rightmost path, tracking the earliest document in its subtree and that document's leaves."""

    depth: float
    earliest: int
    leaves: list[int]

    def adopt(self, child: _SuffixTreeNode) -> list[int]:
        """Merge a completed child into this node, and return the leaves found to duplicate an earlier document."""
        if child.earliest == self.earliest:
            self.leaves += child.leaves
            return []
        duplicate_leaves = child.leaves
        if child.earliest < self.earliest:
            duplicate_leaves, self.leaves, self.earliest = (
                self.leaves,
                child.leaves,
                child.earliest,
            )
        return duplicate_leaves


def _common_prefix_word_count(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    ).bit_length()
    return left.count(b" ", 0, size - (differing_bits + 7) // 8)


def _repeats_in_subtrees(leaves: pa.Table, window: int) -> pa.Table:
    """Return the word count of each leaf's longest prefix shared with an earlier document, or 0 if below ``window``."""
    suffixes, earliest_doc_ids = (
        leaves.sort_by("words").select(["words", "earliest"]).to_pydict().values()
    )
    depths = [0] * len(suffixes)
    stack = []
    previous = b""
    for leaf, (suffix, doc_id) in enumerate(
        chain(zip(suffixes, earliest_doc_ids), [(b"", 0)])
    ):
        branch_depth = _common_prefix_word_count(previous, suffix)
        while stack and stack[-1].depth > branch_depth:
            child = stack.pop()
            if stack and stack[-1].depth >= branch_depth:
                for duplicate_leaf in stack[-1].adopt(child):
                    depths[duplicate_leaf] = stack[-1].depth
            elif branch_depth >= window:
                stack.append(
                    _SuffixTreeNode(branch_depth, child.earliest, child.leaves)
                )
        stack.append(_SuffixTreeNode(math.inf, doc_id, [leaf]))
        previous = suffix
    return pa.table(
        {
            "digest": [sha256(suffix).digest() for suffix in suffixes],
            "earliest": earliest_doc_ids,
            "depth": depths,
        }
    )


def _find_repeats(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return ``(row_key, spans)`` for documents with words to remove. The spans are sorted and may overlap."""
    texts = docs.filter("doc_id IS NOT NULL").select(row_key(), "doc_id", "text")
    with working_tables(docs.sparkSession) as materialize:
        marks = materialize(census.mark_windows(texts, window, with_context=True))
        marked = texts.join(marks.hint("merge"), "row_key").withColumn(
            "text", F.col("text").cast("binary")
        )
        emitted = materialize(
            arrays.map_batches(
                marked, lambda batches: _emit_suffixes(batches, window), _SUFFIX_DDL
            )
        )
        suffixes = emitted.filter("words IS NOT NULL")
        leaves = materialize(
            suffixes.groupBy("words").agg(F.min("doc_id").alias("earliest"))
        )
        groups = partition_by_prefix(leaves, window, group_bytes).groupBy("group")
        depths = materialize(
            groups.applyInArrow(
                lambda group: _repeats_in_subtrees(group, window), _LEAF_DDL
            )
        )
        hashed_suffixes = suffixes.selectExpr(
            "* EXCEPT (words)", "unhex(sha2(words, 256)) AS digest"
        )
        repeats = (
            skew_aware_join(hashed_suffixes, depths, ["digest"], "row_key")
            .selectExpr(
                "row_key", "starts", "if(doc_id > earliest, length, depth) AS length"
            )
            .filter("length > 0")
            .union(
                emitted.filter("words IS NULL").select("row_key", "starts", "length")
            )
        )
        spans = repeats.withColumn("start", F.explode("starts")).groupBy("row_key")
        return materialize_to_parquet(
            spans.agg(F.expr("sort_array(collect_set(struct(start, length))) AS spans"))
        )


def _remove_spans(documents: pa.StructArray) -> list[pa.Array]:
    words = arrays.split_words(documents.field("text"))
    _, text_offsets = arrays.flatten_bytes(documents.field("text"))
    keep_mask = np.ones(len(words.data), bool)
    lengths = np.diff(text_offsets)
    merged_spans = []
    for row, spans in enumerate(documents.field("spans").to_pylist()):
        merged_spans.append(
            _merge_spans((span["start"], span["length"]) for span in spans or [])
        )
        for start, length in merged_spans[-1]:
            word_start = words.offsets[row] + start
            word_end = words.offsets[row] + start + length
            byte_end = (
                words.starts[word_end]
                if word_end < words.offsets[row + 1]
                else text_offsets[row + 1]
            )
            keep_mask[words.starts[word_start] : byte_end] = False
            lengths[row] -= byte_end - words.starts[word_start]
    cleaned_texts = arrays.binaries(
        words.data[keep_mask], arrays.lengths_to_offsets(lengths)
    )
    return [
        cleaned_texts,
        pa.array(np.diff(words.offsets)),
        pa.array(merged_spans, pa.list_(_SPAN_TYPE)),
    ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, group_bytes: int = 2**23
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Windows are matched against the original input, and words are compared exactly. Whitespace after a removed
    word is also removed; all other whitespace is preserved. Every row is returned, with ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans`` (zero-based start and length, in words), which replace existing
    columns of those names. ``group_bytes`` is the amount of suffix text a task holds in memory at a time, and
    never affects the result.

    Null, empty and short texts are unchanged, and long texts are searched in full. A text is not deduplicated
    against itself or other rows with the same id. Rows with a null id are unchanged and do not affect other rows.
    Empty input gives an empty result.
    """
    repeats = _find_repeats(docs, window, group_bytes)
    joined = docs.select(row_key(), pack_row()).join(
        repeats.hint("merge"), "row_key", "left"
    )
    prepared = joined.select(
        F.col("row")
        .withField("text", F.when(F.col("row.text").isNotNull(), ""))
        .alias("row"),
        F.struct("row.text", "spans").alias("document"),
    )
    return unpack_row(
        arrays.with_computed_columns(
            prepared,
            "document",
            f"kept binary, n_words long, spans {_SPANS_DDL}",
            _remove_spans,
        ),
        text=F.when(F.col("row.text").isNotNull(), F.col("kept").cast("string")),
        n_words=F.col("n_words"),
        n_removed=F.expr("aggregate(spans, 0L, (total, span) -> total + span.length)"),
        removed_spans=F.col("spans"),
    )
