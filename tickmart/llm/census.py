"""Count word windows (n-grams) across the corpus and annotate each occurrence with its frequency.

One row per window would shuffle many times the size of the corpus. Instead, each block of documents
pre-aggregates its windows and emits an 8- or 12-byte record per distinct window, packed into one message
(``parcels`` in the code) per hash bucket. Each bucket sums its records and responds only for repeated windows,
and each block maps the responses back to its documents.

With more than ``_FAN_OUT`` buckets, counts are summed by tree aggregation: an intermediate node combines the
messages from a subset of blocks for a range of buckets, just as a block combines its documents. This keeps
messages large and bounds skew: no group holds more than some ten thousand records of even the most common window.

Windows are identified by their bucket plus 32 more hash bits, so about one in 4,000 collides with another and is
counted with it. Repeated windows are always marked, and identical windows always get identical marks. When context
is requested, the preceding word is shuffled and compared verbatim, so a difference in context is never missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tickmart.llm import arrays
from tickmart.session import get_shuffle_partitions

# A mark is one byte: 0 if the window occurs once, otherwise these bits hold roughly log2 of its count.
FREQUENCY_MASK = 0x3F
# Set for one in 256 repeated windows, chosen by hash, so all copies of a long text can be split at the same points.
ANCHOR_FLAG = 0x40
# Set unless every occurrence is preceded by the same word and that word is within the context length limit.
LEFT_DIVERSE_FLAG = 0x80

_TEXT_BYTES_PER_BUCKET = 6 * 2**20
_FAN_OUT = 2**14
_WINDOWS_PER_ANCHOR = 256
# A context is the preceding word plus a space. A lone space is the sentinel for a missing, varying or overlong word.
_NO_CONTEXT, _LONGEST_CONTEXT = b" ", 64
# A record's tally packs the window's first position in its sender (high bits) and log2 of its count there (low bits).
_COUNT_BITS = 4
_COUNT_MASK = 2**_COUNT_BITS - 1
_RESPONSE_DTYPE = np.dtype([("place", "<u4"), ("mark", "u1")])
# Messages are addressed by (level, node); blocks are level 0. Each sender also sends its routing table to itself.
_MESSAGE_SCHEMA = pa.schema(
    {
        "level": pa.int64(),
        "node": pa.int64(),
        "sender": pa.int64(),
        "payload": pa.binary(),
        "contexts": pa.binary(),
        "members": pa.list_(pa.string()),
        "offsets": pa.list_(pa.int64()),
    }
)


class _RoutingTable(NamedTuple):
    """A node's documents or senders, the ``offsets`` of each one's windows, and each window's position in its sender."""

    members: pa.Array
    offsets: np.ndarray
    places: np.ndarray = np.empty(0, "<u4")


class _WindowCounts(NamedTuple):
    """A node's window keys (``bucket << 32 | check``), with their counts, preceding words and routing table."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: pa.Array | None
    roster: _RoutingTable


class _AggregationTree(NamedTuple):
    """Tree layout. ``spans[level]`` is the number of buckets covered by a node one level up; the last span is 1."""

    buckets: int
    spans: list[int]
    with_context: bool

    def record(self, level: int) -> np.dtype:
        names = (
            ["check", "tally", "bucket"]
            if self.spans[level] > 1
            else ["check", "tally"]
        )
        return np.dtype([(name, "<u4") for name in names])


def _build_messages(level: int, **columns: list | np.ndarray | pa.Array) -> pa.Table:
    num_rows = len(columns["node"])
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _MESSAGE_SCHEMA
    }
    return pa.table(
        null_columns | columns | {"level": np.full(num_rows, level)}, _MESSAGE_SCHEMA
    )


def _aggregate_counts(
    window_counts: _WindowCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array | None]:
    """Group by key and return the sort order, the group boundaries, and each group's total and shared context."""
    order = np.argsort(window_counts.keys)
    bounds = arrays.run_boundaries(window_counts.keys[order])
    totals = np.add.reduceat(window_counts.counts[order], bounds[:-1], dtype=np.int64)
    if window_counts.contexts is None:
        return order, bounds, totals, None
    duplicates = np.delete(np.arange(len(order)), bounds[:-1])
    is_diverse = np.zeros(len(totals), bool)
    differs = pc.not_equal(
        window_counts.contexts.take(order[duplicates]),
        window_counts.contexts.take(order[duplicates - 1]),
    )
    is_diverse[
        np.searchsorted(bounds, duplicates[differs.to_numpy(zero_copy_only=False)]) - 1
    ] = True
    shared_contexts = window_counts.contexts.take(
        pa.array(order[bounds[:-1]], mask=is_diverse)
    )
    return order, bounds, totals, shared_contexts.fill_null(_NO_CONTEXT)


def _emit_counts(
    window_counts: _WindowCounts, level: int, node: int, tree: _AggregationTree
) -> pa.Table:
    """Build the next level's messages, with one record per distinct window, plus the sender's routing table."""
    order, bounds, totals, contexts = _aggregate_counts(window_counts)
    first_positions = np.minimum.reduceat(order, bounds[:-1])
    buckets = window_counts.keys[first_positions] >> 32
    span = tree.spans[level]
    tallies = first_positions << _COUNT_BITS | np.minimum(
        np.frexp(totals)[1] - 1, _COUNT_MASK
    )
    fields = {
        "check": window_counts.keys[first_positions],
        "tally": tallies,
        "bucket": buckets,
    }
    records = np.empty(len(first_positions), tree.record(level))
    for name in records.dtype.names:
        records[name] = fields[name]
    # A bucket range has as many intermediate nodes as buckets; each sender picks one by hashing its node id.
    receivers = buckets // span * span + int(
        arrays.mix64(np.array([node], np.uint64))[0] % span
    )
    splits = arrays.run_boundaries(receivers)
    contents = {"payload": arrays.binaries(records, splits)}
    if tree.with_context:
        context_bytes, context_offsets = arrays.flatten_bytes(contexts)
        contents["contexts"] = arrays.binaries(context_bytes, context_offsets[splits])
    count_messages = _build_messages(
        level + 1,
        node=receivers[splits[:-1]],
        sender=np.full(len(splits) - 1, node),
        **contents,
    )

    back_offsets = np.empty(len(order), "<u4")
    back_offsets[order] = order - np.repeat(first_positions, np.diff(bounds))
    members, offsets, sender_positions = window_counts.roster
    payload = back_offsets.tobytes() + sender_positions.tobytes()
    routing_message = _build_messages(
        level,
        node=[node],
        payload=[payload],
        members=[members.to_pylist()],
        offsets=[offsets],
    )
    return pa.concat_tables([count_messages, routing_message])


def _preceding_words(words: arrays.Words, windows: arrays.Windows) -> pa.Array:
    prev_indices = windows.first_words - 1
    has_no_context = (words.ends - words.starts)[prev_indices] > _LONGEST_CONTEXT
    has_no_context[windows.offsets[windows.offsets < len(prev_indices)]] = True
    prev_words = arrays.words_to_array(words).take(
        pa.array(prev_indices, mask=has_no_context)
    )
    return pc.binary_join_element_wise(
        prev_words, _NO_CONTEXT, b"", null_handling="replace"
    )


def _count_blocks(
    batches: Iterable[pa.RecordBatch],
    size: int,
    fold_case: bool,
    tree: _AggregationTree,
) -> Iterator:
    for node, block in enumerate(
        arrays.iter_blocks(batches, "text"), start=TaskContext.get().partitionId() << 32
    ):
        words = arrays.split_words(
            pc.ascii_lower(block["text"]) if fold_case else block["text"]
        )
        hashes = arrays.hash_words(words)
        windows = arrays.hash_word_windows(hashes, words.offsets, size)
        if not len(windows.hashes):
            continue
        buckets = (windows.hashes >> 32) * tree.buckets >> 32
        keys = (buckets << 32 | windows.hashes.astype(np.uint32)).view(np.int64)
        contexts = _preceding_words(words, windows) if tree.with_context else None
        window_counts = _WindowCounts(
            keys,
            np.ones(len(keys), np.uint8),
            contexts,
            _RoutingTable(block["row_key"], windows.offsets),
        )
        yield from _emit_counts(window_counts, 0, node, tree).to_batches()


def _decode_counts(
    parcels: pa.Table, level: int, tree: _AggregationTree
) -> _WindowCounts:
    # Sort by sender so that a retried task assigns the same positions to the records.
    parcels = parcels.sort_by("sender")
    record_dtype = tree.record(level - 1)
    data, offsets = arrays.flatten_bytes(parcels["payload"].combine_chunks())
    records = data.view(record_dtype)
    keys = records["check"].astype(np.int64)
    if "bucket" in record_dtype.names:
        keys |= records["bucket"].astype(np.int64) << 32
    senders = parcels["sender"].combine_chunks().cast(pa.string())
    tallies = records["tally"]
    routing_table = _RoutingTable(
        senders, offsets // record_dtype.itemsize, tallies >> _COUNT_BITS
    )
    context_bytes, _ = arrays.flatten_bytes(parcels["contexts"].combine_chunks())
    contexts = arrays.binaries(
        context_bytes,
        np.append(0, np.flatnonzero(context_bytes == ord(_NO_CONTEXT)) + 1),
    )
    return _WindowCounts(
        keys,
        1 << (tallies & _COUNT_MASK),
        contexts if tree.with_context else None,
        routing_table,
    )


def _combine_counts(parcels: pa.Table, level: int, tree: _AggregationTree) -> pa.Table:
    return _emit_counts(
        _decode_counts(parcels, level, tree), level, parcels["node"][0].as_py(), tree
    )


def _emit_marks(
    routing_table: _RoutingTable, marks: np.ndarray, level: int
) -> pa.Table:
    """Build a response for each sender with the marks of its repeated windows."""
    repeated = np.flatnonzero(marks)
    responses = np.empty(len(repeated), _RESPONSE_DTYPE)
    responses["place"], responses["mark"] = (
        routing_table.places[repeated],
        marks[repeated],
    )
    splits = np.searchsorted(repeated, routing_table.offsets)
    messages = _build_messages(
        level - 1,
        node=routing_table.members.cast(pa.int64()),
        payload=arrays.binaries(responses, splits),
    )
    return messages.filter(np.diff(splits) > 0)


def _reduce_to_marks(parcels: pa.Table, level: int, tree: _AggregationTree) -> pa.Table:
    window_counts = _decode_counts(parcels, level, tree)
    order, bounds, totals, contexts = _aggregate_counts(window_counts)
    window_marks = np.frexp(totals - 1)[1].astype(np.uint8)
    if tree.with_context:
        window_marks[
            (totals > 1)
            & pc.equal(contexts, _NO_CONTEXT).to_numpy(zero_copy_only=False)
        ] |= LEFT_DIVERSE_FLAG
        window_marks[
            (totals > 1)
            & (window_counts.keys[order[bounds[:-1]]] % _WINDOWS_PER_ANCHOR == 0)
        ] |= ANCHOR_FLAG
    marks = np.empty(len(order), np.uint8)
    marks[order] = np.repeat(window_marks, np.diff(bounds))
    return _emit_marks(window_counts.roster, marks, level)


def _decode_marks(parcels: pa.Table) -> tuple[_RoutingTable, np.ndarray]:
    """Return a sender's routing table and the mark for every window of its members."""
    is_routing_row = parcels["members"].is_valid()
    (routing_row,) = parcels.filter(is_routing_row).to_pylist()
    responses = np.frombuffer(
        b"".join(parcels["payload"].filter(pc.invert(is_routing_row)).to_pylist()),
        _RESPONSE_DTYPE,
    )
    back_offsets, sender_positions = np.split(
        np.frombuffer(routing_row["payload"], "<u4"), [routing_row["offsets"][-1]]
    )
    marks = np.zeros(len(back_offsets), np.uint8)
    marks[responses["place"]] = responses["mark"]
    routing_table = _RoutingTable(
        pa.array(routing_row["members"]),
        np.array(routing_row["offsets"]),
        sender_positions,
    )
    return routing_table, marks[np.arange(len(marks)) - back_offsets]


def _propagate_marks(parcels: pa.Table, level: int, tree: _AggregationTree) -> pa.Table:
    return _emit_marks(*_decode_marks(parcels), level)


def _mark_documents(parcels: pa.Table) -> pa.Table:
    (row_keys, offsets, _), marks = _decode_marks(parcels)
    has_repeats = np.diff(np.searchsorted(np.flatnonzero(marks), offsets)) > 0
    return pa.table(
        {"row_key": row_keys, "marks": arrays.binaries(marks, offsets)}
    ).filter(has_repeats)


def _run_tree_level(
    parcels: DataFrame,
    step_fn: Callable[..., pa.Table],
    level: int,
    tree: _AggregationTree,
) -> DataFrame:
    """Apply ``step_fn`` to every node at ``level``; routing tables from lower levels pass through unchanged."""
    return parcels.groupBy("level", "node").applyInArrow(
        lambda group: (
            step_fn(group, level, tree) if group["level"][0].as_py() == level else group
        ),
        parcels.schema,
    )


def mark_windows(
    texts: DataFrame, size: int, fold_case: bool = False, with_context: bool = False
) -> DataFrame:
    """Return ``(row_key, marks)`` for ``(row_key, text)`` rows with a ``size``-word window that repeats in the corpus.

    ``marks`` has one byte per window, in text order. ``LEFT_DIVERSE_FLAG`` and ``ANCHOR_FLAG`` are set only when
    ``with_context`` is true.
    """
    text_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(texts.sparkSession)
    )
    depth = max(math.ceil(math.log(num_buckets, _FAN_OUT)), 1)
    fan_out = math.ceil(num_buckets ** (1 / depth))
    tree = _AggregationTree(
        num_buckets,
        [fan_out**exponent for exponent in reversed(range(depth))],
        with_context,
    )

    # Sort within partitions so that a retried task builds the same blocks.
    sorted_df = texts.select("row_key", "text").sortWithinPartitions("row_key")
    messages_df = arrays.map_batches(
        sorted_df,
        lambda batches: _count_blocks(batches, size, fold_case, tree),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    for level in range(1, depth):
        messages_df = _run_tree_level(messages_df, _combine_counts, level, tree)
    messages_df = _run_tree_level(messages_df, _reduce_to_marks, depth, tree)
    for level in reversed(range(1, depth)):
        messages_df = _run_tree_level(messages_df, _propagate_marks, level, tree)
    return (
        messages_df.groupBy("node")
        .applyInArrow(_mark_documents, "row_key string, marks binary")
        .distinct()
    )
