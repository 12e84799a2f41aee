"""Utilities for vectorized processing of document blocks as flat NumPy arrays within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickmart.session import ARROW_BATCH_BYTES_KEY, apply_recommended_setting

T = TypeVar("T")

BLOCK_BYTES = 2**21
BLOCK_ROWS = 2**13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_lengths, values.flatten()))
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_size`` bytes or list elements of ``column``."""
    for batch in batches:
        block_ids = (
            lengths_to_offsets(_lengths(batch[column]))[:-1] // block_size
            + np.arange(len(batch)) // BLOCK_ROWS
        )
        for start, end in pairwise(run_boundaries(block_ids)):
            yield batch.slice(start, end - start)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to wide rows.

    Spark can limit the Arrow batch size only at session level. ``build_session`` sets this limit, and it is applied here
    to any session without its own, since the default would let a task hold several copies of 64 MB of text.
    """
    apply_recommended_setting(df.sparkSession, ARROW_BATCH_BYTES_KEY)
    return df.mapInArrow(func, schema)


def with_computed_columns(
    df: DataFrame,
    input_column: str,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence[Any]],
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``input_column`` with the ``output_ddl`` columns, produced by calling ``compute`` on each block of it.

    Other columns are passed through, unless an output column has the same name.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_indices = [
        i
        for i, name in enumerate(df.columns)
        if name.lower() not in (input_column, *added_schema.names)
    ]
    # Use placeholder names, since ``mapInArrow`` cannot handle column names that contain a dot.
    renamed_df = df.toDF(
        *[
            input_column if name.lower() == input_column else f"_{i}"
            for i, name in enumerate(df.columns)
        ]
    )
    schema = StructType(
        [*(renamed_df.schema[i] for i in passthrough_indices), *added_schema]
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, input_column, block_size):
            yield pa.record_batch(
                [
                    *map(block.column, passthrough_indices),
                    *compute(block[input_column]),
                ],
                schema.names,
            )

    return map_batches(renamed_df, process_batches, schema).toDF(
        *[df.columns[i] for i in passthrough_indices], *added_schema.names
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that calls ``factory`` on them once per Python worker.

    The arguments must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def one_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a possibly empty table into a single record batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``items``, split at ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * items.itemsize)
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(items).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``items``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class Words(NamedTuple):
    """The words in a block. Word i is ``data[starts[i]:ends[i]]``, and ``offsets`` marks the document boundaries."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    space_mask = np.concatenate([[True], is_space(data), [True]])
    is_boundary = space_mask[:-1] != space_mask[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & ~space_mask[1:])
    return Words(
        data,
        starts,
        np.flatnonzero(is_boundary & ~space_mask[:-1]),
        np.searchsorted(starts, offsets),
    )


def words_to_array(words: Words) -> pa.Array:
    """Convert the words to an Arrow binary array."""
    return binaries(
        words.data[~is_space(words.data)], lengths_to_offsets(words.ends - words.starts)
    )


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word. Hashing of short words is vectorized, eight bytes at a time."""
    uint64_view = np.ndarray(
        len(words.data), "<u8", np.pad(words.data, (0, 8)), strides=(1,)
    )
    lengths = words.ends - words.starts
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending = slice(None)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        chunk = (
            uint64_view[words.starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - byte_offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > byte_offset + 8)
    for word_index in pending:
        hashes[word_index] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[word_index] : words.ends[word_index]]
        )
    return hashes


class Windows(NamedTuple):
    """Word n-grams, each with a 64-bit hash and its first word's index. ``offsets`` marks the document boundaries."""

    hashes: np.ndarray
    first_words: np.ndarray
    offsets: np.ndarray


def hash_word_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> Windows:
    """Hash every sliding window of ``window_size`` words within each document, given its word hashes."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    window_offsets = lengths_to_offsets(window_counts)
    first_words = np.arange(window_offsets[-1]) + np.repeat(
        offsets[:-1] - window_offsets[:-1], window_counts
    )
    window_hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for i in range(window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += word_hashes[i : i + len(window_hashes)]
    return Windows(mix64(window_hashes[first_words]), first_words, window_offsets)
