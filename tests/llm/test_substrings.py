from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    Documents,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import frame, collect_rows
from tickmart.llm import census, substrings
from tickmart.llm.substrings import partition_by_prefix, remove_repeated_passages
from tickmart.session import changed_settings


def reference_substring_dedup(rows: Documents, window: int) -> Counter:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = tokenize_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    results = Counter()
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(tokenize_words(text))
            if position not in removed_positions
        )
        results[
            doc_id, len(tokenize_words(text)), len(removed_positions), remaining_words
        ] += 1
    return results


def summarize_results(deduped_df) -> Counter:
    rows = collect_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return Counter((*fields, tuple(tokenize_words(text))) for *fields, text in rows)


def test_handles_edge_cases_and_conflicting_columns(spark):
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, edge_case_documents()))
    )
    assert summarize_results(deduped_df) == reference_substring_dedup(
        edge_case_documents(), 13
    )
    assert collect_rows(
        deduped_df.filter("doc_id = 1"), "text", "spans", "row", "`odd.name`"
    ) == [(None, *["mine"] * 3)]


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (4, 7), (13, 2)])
def test_overlapping_duplicates_in_small_groups_match_reference(
    cluster_like, window, vocabulary
):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 70, vocabulary))
        for doc_id in random.Random(0).sample(range(999), 150)
    ]
    deduped_df = remove_repeated_passages(
        documents(cluster_like, rows), window, group_bytes=2000
    )
    assert summarize_results(deduped_df) == reference_substring_dedup(rows, window)


def test_deduplicates_passage_shared_by_thousands_of_documents(cluster_like):
    rows = [
        (
            9999 - n,
            f"{random_text(n, n % 3)} {random_text(-9999, 20)} {random_text(n // 2 + 10**5, 4)}",
        )
        for n in range(3000)
    ]
    assert summarize_results(
        remove_repeated_passages(documents(cluster_like, rows))
    ) == reference_substring_dedup(rows, 13)


def test_distinguishes_preceding_words_despite_partial_hash_collision(spark):
    passage = [f"p{i}" for i in range(1, 14)]
    rows = [
        (
            doc_id,
            " ".join(
                [preceding_word + suffix, *(word + suffix for word in passage[:length])]
            ),
        )
        for suffix in ("", "x" * 70)
        for doc_id, preceding_word, length in [
            (1, "w290918", 13),
            (2, "w280183", 13),
            (3, "w290918", 12),
        ]
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert summarize_results(deduped_df) == reference_substring_dedup(rows, 13)
    assert collect_rows(deduped_df.filter("doc_id = 2"), "n_removed") == [(13,), (13,)]


def test_long_duplicates_across_partitions_respect_group_size_limit(
    cluster_like, monkeypatch
):
    group_sizes, group_bytes = [], 2**16

    def partition_spy(*args):
        grouped_df = partition_by_prefix(*args)
        group_sizes.extend(
            size
            for _, size in grouped_df.groupBy("group")
            .agg(F.sum(F.length("words")))
            .collect()
        )
        return grouped_df

    monkeypatch.setattr(substrings, "partition_by_prefix", partition_spy)
    # Half of the copies are complete; the rest are truncated to different lengths.
    text_expr = f"substring_index('{random_text(0, 20_000)}', ' ', int(20000 - id % 2 * id * 100))"
    docs_df = cluster_like.range(100).selectExpr("id AS doc_id", f"{text_expr} AS text")
    with changed_settings(cluster_like, {"spark.sql.shuffle.partitions": 32}):
        deduped_df = remove_repeated_passages(docs_df, group_bytes=group_bytes)
    assert collect_rows(
        deduped_df.filter("n_removed != n_words"), "doc_id", "n_removed"
    ) == [(0, 0)]
    assert max(group_sizes) <= group_bytes


def test_reports_removed_spans_and_preserves_whitespace(spark):
    rows = [(1, "a b c d"), (2, "x\ta b\nc  y\n\nb c d"), (3, "p q r p q r")]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3).orderBy(
        "doc_id"
    )
    expected = [("a b c d", []), ("x\ty\n\n", [(1, 3), (5, 3)]), ("p q r p q r", [])]
    assert collect_rows(deduped_df, "text", "removed_spans") == expected


def test_extends_prefixes_only_until_suffixes_fit_size_limit(spark):
    common_suffixes = [f"of the w{i} end ".encode() for i in range(400)]
    suffixes_df = frame(
        spark,
        "words binary",
        [(words,) for words in [*common_suffixes, b"rare a b c ", b"rare x y z "]],
    )
    grouped_df = partition_by_prefix(
        suffixes_df, window=4, group_bytes=250 * substrings._PREFIXES_PER_GROUP
    )
    prefixes = dict(collect_rows(grouped_df, "string(words)", "prefix"))
    assert prefixes["rare a b c "] == prefixes["rare x y z "]
    assert len(set(prefixes.values())) == 401


def test_mark_windows_flags_frequency_and_left_context(spark):
    texts_df = frame(
        spark,
        "row_key string, text string",
        [("1", "x a b c"), ("2", "y a b c z"), ("3", "p q r")],
    )
    flags_by_key = {
        key: list(flags)
        for key, flags in collect_rows(
            census.mark_windows(texts_df, 2, with_context=True)
        )
    }
    assert flags_by_key == {
        "1": [0, 1 | census.LEFT_DIVERSE_FLAG, 1],
        "2": [0, 1 | census.LEFT_DIVERSE_FLAG, 1, 0],
    }


def test_multi_stage_shuffle_matches_reference(cluster_like, monkeypatch):
    monkeypatch.setattr(census, "_TEXT_BYTES_PER_BUCKET", 400)
    monkeypatch.setattr(census, "_FAN_OUT", 4)
    rows = [
        (doc_id, random_text(doc_id, doc_id % 70, vocabulary=7))
        for doc_id in range(150)
    ]
    assert summarize_results(
        remove_repeated_passages(documents(cluster_like, rows), window=4)
    ) == reference_substring_dedup(rows, 4)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
