"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003). Everything runs in the JVM.

Each n-gram of ``gram`` tokens gets a Karp-Rabin hash. The minimum hash in each sliding window of ``window``
hashes is kept with its position, taking the rightmost on ties. Two texts that share ``gram + window - 1``
consecutive tokens are guaranteed to share a hash, and the positions locate the match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm.text import WORD_PATTERN, bind_once, null_to_empty

# Character-level tokens for scripts written without spaces; use them with a larger ``gram``.
CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"
# The largest prime below 2 ** 32, and the base of the hash polynomial.
MODULUS, BASE = 4_294_967_291, 1_000_003
_POSITION_BITS = 31
_MAX_POSITION = 2**_POSITION_BITS - 1

# Combines the aggregates of two adjacent runs, given the length of the second.
CombineFn = Callable[[Column, Column, int], Column]


def _aggregate_runs(items: Column, length: int, combine: CombineFn) -> Column:
    """Aggregate the run of up to ``length`` items starting at each position, by recursive doubling."""
    if length == 1:
        return items

    def merge_runs(
        heads: Column, head_length: int, tails: Column, tail_length: int
    ) -> Column:
        shifted_tails = F.slice(tails, head_length + 1, F.size(tails))
        return F.zip_with(
            heads, shifted_tails, lambda head, tail: combine(head, tail, tail_length)
        )

    half = length // 2
    doubled = bind_once(
        _aggregate_runs(items, half, combine),
        lambda halves: merge_runs(halves, half, halves, half),
    )
    return merge_runs(doubled, length - 1, items, 1) if length % 2 else doubled


def _aggregate_sliding_windows(
    items: Column, length: int, combine: CombineFn
) -> Column:
    """Aggregate each full sliding window of ``length`` items. A shorter array is treated as a single window."""

    def aggregate_full_windows(values: Column) -> Column:
        return F.slice(
            _aggregate_runs(values, length, combine),
            1,
            F.greatest(F.size(values) - length + 1, F.lit(1)),
        )

    return bind_once(items, aggregate_full_windows)


def _combine_rolling_hashes(head: Column, tail: Column, tail_length: int) -> Column:
    # Use the residue closest to zero so that the product does not overflow 64 bits.
    factor = (pow(BASE, tail_length, MODULUS) + MODULUS // 2) % MODULUS - MODULUS // 2
    return F.pmod(head * factor + F.coalesce(tail, F.lit(0)), F.lit(MODULUS))


def winnow(
    text: Column | str, gram: int = 4, window: int = 8, token: str = WORD_PATTERN
) -> Column:
    """Compute a text's fingerprint: ``(hash, position)`` structs in text order, with zero-based token positions.

    Tokens are matches of the ``token`` pattern in the lowercased text, so case and whitespace are ignored. Texts
    with fewer than ``gram`` tokens are zero-padded, and fewer than ``window`` n-grams form a single window. Null and
    blank texts produce no hashes.
    """
    tokens = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(token), 0)
    gram_hashes = _aggregate_sliding_windows(
        F.transform(tokens, lambda x: F.pmod(F.xxhash64(x), F.lit(MODULUS))),
        gram,
        _combine_rolling_hashes,
    )
    # Pack each n-gram into one sort key that orders by hash, then by descending position.
    sort_keys = F.transform(
        gram_hashes,
        lambda gram_hash, position: F.shiftleft(gram_hash, _POSITION_BITS)
        + (_MAX_POSITION - position),
    )
    window_minima = F.array_distinct(
        _aggregate_sliding_windows(
            sort_keys, window, lambda head, tail, _: F.least(head, tail)
        )
    )
    return F.transform(
        window_minima,
        lambda sort_key: F.struct(
            F.shiftright(sort_key, _POSITION_BITS).alias("hash"),
            (_MAX_POSITION - sort_key.bitwiseAND(_MAX_POSITION))
            .cast("int")
            .alias("position"),
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        F.size(set_op(left["hash"], right["hash"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``HASH@position`` entries with hexadecimal hashes."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(
            "@", F.hex(entry["hash"]), entry["position"].cast("string")
        ),
    )
    return F.concat_ws(" ", entries)


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    output_col: str = "fingerprint",
    **options: int | str,
) -> DataFrame:
    """Add the ``winnow`` fingerprint of each full text, without a shuffle.

    Rows are processed independently, so ids may be null or duplicated and the input may be empty. An existing
    ``output_col`` column is replaced.
    """
    return docs.withColumn(output_col, winnow(text, **options))
