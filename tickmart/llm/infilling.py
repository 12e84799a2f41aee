"""Fill-in-the-middle (FIM): move a random span of each text to the end so that a model learns to infill.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
Each block of documents is processed entirely with Arrow kernels: texts are split into lists of units, the lists are
flattened, each unit is assigned to the prefix, middle or suffix by its position, and each segment is concatenated.
All randomness is derived from a hash of the document id, so task retries produce the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays
from tickmart.llm.text import null_to_empty, unpack_row

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
# Patterns for ``InfillingConfig.unit``.
TOKENS = "[A-Za-z]+|[^A-Za-z]"
CHARACTERS = "(?s:.)"
LINES = "\n"

_PREFIX, _MIDDLE, _SUFFIX = range(3)
# This byte never occurs in valid UTF-8.
_UNIT_DELIMITER = b"\xff"
# Small enough for a block's units, positions and segment ids to fit in the CPU cache.
_BLOCK_BYTES = 2**17
_RESULT_DDL = (
    "text string, n_units long, form string, prefix_chars long, middle_chars long"
)


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use SPM format.

    Texts are split only at unit boundaries; each match of the RE2 pattern ``unit`` ends a unit.
    """

    unit: str = TOKENS
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        is_nested = any(mark in other for mark, other in permutations(self.marks, 2))
        pairs = product(self.marks, repeat=2)
        if is_nested or any(
            other.startswith(mark[start:])
            for mark, other in pairs
            for start in range(1, len(mark))
        ):
            raise ValueError(
                "Marks that can overlap would make a text impossible to restore."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _seeded_random_columns(seed: int) -> list[Column]:
    """Return four unsigned 32-bit pseudorandom columns derived from the seed and ``doc_id``."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), null_to_empty(F.col("doc_id").cast("string"))), 256
    )
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _choose_format(
    text: Column,
    is_sampled: Column,
    is_suffix_first: Column,
    sentinels: tuple[str, ...],
) -> Column:
    is_plain = (text == "") | ~is_sampled
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    return (
        F.when(is_plain, PLAIN)
        .when(is_suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )


def _build_unit_lists(units: pa.Array, counts: pa.Array) -> pa.LargeListArray:
    """Group ``units`` into consecutive lists whose lengths are given by ``counts``."""
    return pa.LargeListArray.from_arrays(
        pa.concat_arrays([pa.array([0]), pc.cumulative_sum(counts)]), units
    )


def _split_units(texts: pa.Array, pattern: str) -> pa.LargeListArray:
    """Split each text into units. Any non-empty remainder after the last match is also a unit."""
    delimited = pc.replace_substring_regex(
        texts.cast(pa.large_string()), pattern, rb"\0" + _UNIT_DELIMITER
    )
    parts = pc.split_pattern(delimited.cast(pa.large_binary()), _UNIT_DELIMITER)
    is_unit = pc.greater(pc.binary_length(parts.values), 0)
    units_before = pa.concat_arrays(
        [pa.array([0]), pc.cumulative_sum(is_unit.cast(pa.int64()))]
    )
    return pa.LargeListArray.from_arrays(
        units_before.take(parts.offsets), parts.values.filter(is_unit)
    )


def _remainder(dividends: pa.Array, divisors: pa.Array) -> pa.Array:
    return pc.subtract(dividends, pc.multiply(pc.divide(dividends, divisors), divisors))


def _pieces(
    units: pa.LargeListArray, prefix_ends: pa.Array, middle_ends: pa.Array
) -> list[pa.Array]:
    """Return the prefix, middle and suffix of each text."""
    flat_units = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    positions = pc.subtract(pa.arange(0, len(flat_units)), units.offsets.take(parents))
    past_end = [
        pc.greater_equal(positions, ends.take(parents)).cast(pa.int8())
        for ends in (prefix_ends, middle_ends)
    ]
    segment_ids = pc.add(*past_end)
    counts = {
        _PREFIX: prefix_ends,
        _MIDDLE: pc.subtract(middle_ends, prefix_ends),
        _SUFFIX: pc.subtract(pc.list_value_length(units), middle_ends),
    }
    segments = [
        _build_unit_lists(flat_units.filter(pc.equal(segment_ids, segment_id)), sizes)
        for segment_id, sizes in counts.items()
    ]
    return [
        pc.binary_join(segment, pa.scalar(b"", flat_units.type)).cast(pa.string())
        for segment in segments
    ]


def _rearrange(documents: pa.StructArray, infilling: InfillingConfig) -> list[pa.Array]:
    texts, formats, random_values = documents.flatten()
    units = _split_units(texts, infilling.unit)
    counts = pc.list_value_length(units)
    split_points = [
        _remainder(pc.list_element(random_values, i), pc.add(counts, 1))
        for i in range(2)
    ]
    prefixes, middles, suffixes = _pieces(
        units, pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
    )
    prefix, suffix, middle = zip(infilling.marks, (prefixes, suffixes, middles))
    texts_by_format = {
        PLAIN: texts,
        PREFIX_FIRST: pc.binary_join_element_wise(*prefix, *suffix, *middle, ""),
        SUFFIX_FIRST: pc.binary_join_element_wise(*suffix, *prefix, *middle, ""),
    }
    rearranged = pc.choose(
        pc.index_in(formats, pa.array(list(texts_by_format))), *texts_by_format.values()
    )
    lengths = [
        pc.if_else(pc.equal(formats, PLAIN), None, pc.utf8_length(segment))
        for segment in (prefixes, middles)
    ]
    return [
        rearranged,
        counts,
        formats,
        *(length.cast(pa.int64()) for length in lengths),
    ]


def fill_in_middle(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply FIM to each full ``text`` without a shuffle, adding ``n_units``, ``form`` and segment lengths.

    The ``psm`` format is prefix, suffix, middle, each preceded by its sentinel; ``spm`` puts the suffix first;
    ``plain`` is the original text. ``prefix_chars`` and ``middle_chars`` count code points and are null for ``plain``.

    Null texts become empty strings. Texts that are empty or contain a sentinel stay plain, and invalid UTF-8 bytes
    become U+FFFD. If the two split points are equal, the middle is empty. Rows with the same id, or with a null id,
    get the same random values, and duplicate rows are preserved. Other columns pass through unless an output column
    has the same name. Empty input gives an empty result.
    """
    *split_rands, sample_rand, format_rand = _seeded_random_columns(infilling.seed)
    row = F.struct("*").withField("text", F.lit(""))
    texts = docs.select(
        row.alias("row"),
        "doc_id",
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    is_sampled = sample_rand % 100 < infilling.percent
    is_suffix_first = format_rand % 100 < infilling.suffix_first_percent
    form = _choose_format(F.col("text"), is_sampled, is_suffix_first, infilling.marks)
    documents = texts.select(
        "row", F.struct("text", form, F.array(*split_rands)).alias("document")
    )
    transformed = arrays.with_computed_columns(
        documents,
        "document",
        _RESULT_DDL,
        lambda block: _rearrange(block, infilling),
        _BLOCK_BYTES,
    )
    return unpack_row(
        transformed, **{name: F.col(name) for name in transformed.columns[1:]}
    )


def restore_text(
    text: Column | str = "text",
    form: str = "form",
    infilling: InfillingConfig = InfillingConfig(),
) -> Column:
    """Invert ``fill_in_middle`` in the JVM, using only the transformed text and its ``form``."""
    prefix, suffix, middle = infilling.marks

    def extract_between(start_mark: str, end_mark: str) -> Column:
        return F.substring_index(F.substring_index(text, end_mark, 1), start_mark, -1)

    middle_text = F.substring_index(text, middle, -1)
    return (
        F.when(
            F.col(form) == PREFIX_FIRST,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            F.col(form) == SUFFIX_FIRST,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(null_to_empty(text))
    )
