from __future__ import annotations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    edge_case_documents,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import frame, collect_rows
from tickmart.llm.winnowing import (
    BASE,
    CHARACTER_PATTERN,
    MODULUS,
    format_fingerprint,
    fingerprint_similarity,
    winnow,
    with_fingerprint,
)


def reference_fingerprints(
    text: str | None, ngram_size: int, window: int
) -> list[tuple[int, int]]:
    digests = [
        xxhash.xxh64_digest(word.encode(), seed=42)
        for word in tokenize_words((text or "").lower())
    ]
    tokens = [int.from_bytes(digest, signed=True) % MODULUS for digest in digests]
    tokens += [0] * (ngram_size - len(tokens)) if tokens else []
    hashes, rolling_hash = [], 0
    for position, token in enumerate(tokens):
        outgoing_term = (
            tokens[position - ngram_size] * BASE**ngram_size
            if position >= ngram_size
            else 0
        )
        rolling_hash = (rolling_hash * BASE + token - outgoing_term) % MODULUS
        if position >= ngram_size - 1:
            hashes.append(rolling_hash)
    windows = [
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__)
        for positions in windows
        if positions
    }
    return [(hashes[position], position) for position in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(4, 8), (1, 1), (7, 5)])
def test_fingerprints_match_reference(spark, gram, window):
    rows = edge_case_documents() + [
        (length, random_text(length, length, vocabulary=2)) for length in range(40)
    ]
    fingerprinted_df = with_fingerprint(
        with_conflicting_columns(documents(spark, rows)), gram=gram, window=window
    )
    assert [
        fingerprint for (fingerprint,) in collect_rows(fingerprinted_df, "fingerprint")
    ] == [reference_fingerprints(text, gram, window) for _, text in rows]
    assert not uses_python_udf(fingerprinted_df)


def test_breaks_ties_by_rightmost_position(spark):
    fingerprinted_df = with_fingerprint(
        documents(spark, [(1, "a " * 7)]), gram=2, window=3
    )
    assert collect_rows(fingerprinted_df, "fingerprint.position") == [([2, 3, 4, 5],)]


def test_detects_shared_substring_at_guarantee_threshold(spark):
    pairs = [
        (
            f"{random_text(seed + 500, seed)} {random_text(seed, 11)} a",
            f"b {random_text(seed, 11).upper()} {random_text(seed + 900, 30)}",
        )
        for seed in range(99)
    ]
    pairs_df = frame(spark, "one string, other string", pairs)
    assert (
        pairs_df.filter(
            fingerprint_similarity(winnow("one"), winnow("other")) == 0
        ).count()
        == 0
    )


def test_fingerprint_similarity_and_formatting(spark):
    pairs = [
        (None, ""),
        (None, "東京"),
        ("東京の株価は上がった", "東京の株価 は上がった"),
    ]
    pairs_df = frame(spark, "one string, other string", pairs)
    char_fingerprints = [
        winnow(name, token=CHARACTER_PATTERN) for name in pairs_df.columns
    ]
    assert collect_rows(
        pairs_df.select(fingerprint_similarity(*char_fingerprints))
    ) == [(1,), (0,), (1,)]
    fingerprint_col = F.expr(
        "array(struct(255L AS hash, 0 AS position), struct(16L AS hash, 12 AS position))"
    )
    assert collect_rows(spark.range(1).select(format_fingerprint(fingerprint_col))) == [
        ("FF@0 10@12",)
    ]


def test_handles_empty_input(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
