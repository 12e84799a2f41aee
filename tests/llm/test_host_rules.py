from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    edge_case_documents,
    random_text,
    uses_python_udf,
    sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import frame, collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import queries
from tickmart.llm.host_rules import apply_host_rules, fit_beta_prior, text_metrics
from tickmart.llm.url_filter import url_host

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_text_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text_at_threshold = f"a b c d e {random_text(0, 40)} a b c d e"
    rows = [
        *edge_case_documents(),
        (20, text_at_threshold),
        (21, "a a a a a a"),
        (22, "x\n\n \n \nx\nx\r\n<b>#"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "source", F.lit(None).cast("string")
    )
    assert Counter(collect_rows(apply_host_rules(docs), *BASE_COLUMNS)) == Counter(
        reference_text_metrics(*row) for row in rows
    )
    assert not uses_python_udf(docs.select(text_metrics("text")))


def test_keeps_clean_documents_in_sample_corpus(spark):
    result_df = queries.host_quality_rules(spark, sample_data_dir("sf0.01"))
    assert collect_sorted_rows(result_df, *BASE_COLUMNS) == sorted(
        reference_text_metrics(*row)
        for row in sample_rows("documents", "doc_id", "text")
    )
    assert result_df.filter("kept = rule_failed OR kept AND base_failed").count() == 0


def test_rejects_document_failing_any_rule_even_if_host_passes(spark):
    duplicate_lines_text = "\n".join([random_text(1, 20), *["again"] * 3])
    rows = [
        (0, "<#> " * 4 + random_text(0, 10)),
        (1, duplicate_lines_text),
        *[(doc_id, random_text(doc_id, 20)) for doc_id in range(2, 20)],
    ]
    result_df = apply_host_rules(documents(spark, rows), F.lit("host"))
    assert collect_sorted_rows(
        result_df.filter("NOT kept"), "doc_id", "host_kept AND NOT base_failed"
    ) == [(0, True), (1, True)]


def test_rejects_passing_documents_only_from_hosts_with_enough_failures(cluster_like):
    host_stats = {f"fair{i}": (40, i % 8) for i in range(30)} | {
        "spam": (60, 50),
        "unlucky": (3, 2),
    }
    rows = [
        (
            doc_id,
            "too short" if doc_id < failure_count else random_text(doc_id, 20),
            f"https://{host}/page",
        )
        for host, (doc_count, failure_count) in host_stats.items()
        for doc_id in range(doc_count)
    ]
    result_df = apply_host_rules(
        frame(cluster_like, "doc_id long, text string, url string", rows),
        url_host("url"),
    )
    assert Counter(
        collect_rows(result_df.filter("NOT kept AND NOT base_failed"), "host")
    ) == {("spam",): 10}
    assert 0.13 < result_df.filter("host = 'unlucky'").first().host_failure_rate < 0.5


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    host_stats = list(
        zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        )
    )
    assert fit_beta_prior(
        frame(spark, "documents long, failures long", host_stats)
    ) == pytest.approx((2, 8), rel=0.1)


def test_handles_empty_input(spark):
    assert (
        apply_host_rules(
            frame(spark, "doc_id long, text string, source string", [])
        ).count()
        == 0
    )
