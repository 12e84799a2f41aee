from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    edge_case_documents,
    uses_python_udf,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import frame, collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import queries
from tickmart.llm.mixing import allocate_tokens, mix_documents, assign_cyclic_weights

SIZED = "doc_id long, source string, tokens long"
WEIGHTS = "source string, weight double"


def totals_by_source(allocation_df) -> dict:
    totals_df = allocation_df.groupBy("source", "target").agg(F.sum("taken"))
    return {source: (target, taken) for source, target, taken in totals_df.collect()}


def test_assigns_weights_round_robin_in_code_point_order(spark):
    docs_df = frame(
        spark, "source string", [("b",), (None,), ("é",), ("B",), ("",), ("b",)]
    )
    assert dict(collect_rows(assign_cyclic_weights(docs_df, (5, 2, 1)))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1,000-token budget, a hits its cap immediately; b only does after receiving its share of a's excess.
    docs_df = frame(
        spark,
        SIZED,
        [
            (1, "a", 10),
            (2, "b", 100),
            (3, "c", 490),
            (4, None, 300),
            (5, "unweighted", 100),
        ],
    )
    weights_df = frame(
        spark,
        WEIGHTS,
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    expected = {
        "a": (30, 30),
        "b": (300, 300),
        "c": (335, 335),
        None: (335, 335),
        "unweighted": (0, 0),
    }
    assert (
        totals_by_source(allocate_tokens(docs_df, weights_df, F.col("tokens")))
        == expected
    )


def test_skewed_source_cutoff_matches_window_running_total(cluster_like):
    docs_df = cluster_like.range(3000).selectExpr(
        "id AS doc_id", "if(id % 9 > 0, 'hot', 'cold') source", "id % 50 tokens"
    )
    weights_df = frame(cluster_like, WEIGHTS, [("hot", 3.0), ("cold", 1.0)])
    allocation_df = allocate_tokens(docs_df, weights_df, F.col("tokens"), seed=7)
    offset_expr = (
        "sum(size) OVER (PARTITION BY source ORDER BY xxhash64(7, doc_id, size)) - size"
    )
    for size, source_size, target, taken, offset in collect_rows(
        allocation_df, "size", "source_size", "target", "taken", offset_expr
    ):
        assert taken == sum(
            min(max(round(target) - epoch * source_size - offset, 0), size)
            for epoch in range(3)
        )
    assert collect_sorted_rows(allocation_df) == collect_sorted_rows(
        allocate_tokens(docs_df.repartition(5), weights_df, F.col("tokens"), seed=7)
    )
    assert not uses_python_udf(allocation_df)


def test_mixed_word_counts_match_allocation_for_edge_cases(spark):
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_documents())
    ).withColumn("source", F.expr("string(pmod(doc_id, 3))"))
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    mixed_df = mix_documents(docs_df, weights_df)
    word_counts = Counter()
    for source, text, passthrough_values in collect_rows(
        mixed_df, "source", "text", "concat(size, taken, row, key)"
    ):
        word_counts[source] += len(tokenize_words(text))
        assert passthrough_values == "mine" * 4 and any(
            (full_text or "").startswith(text) for _, full_text in edge_case_documents()
        )
    allocated_totals = totals_by_source(
        allocate_tokens(docs_df, weights_df, F.regexp_count("text", F.lit(r"\S+")))
    )
    assert word_counts == {
        source: round(target) for source, (target, _) in allocated_totals.items()
    }
    assert set(collect_rows(mixed_df, "epoch")) == {(1,), (2,), (3,)}


def test_sample_corpus_mix_preserves_total_token_count(spark):
    allocation_df = queries.source_mix(spark, sample_data_dir("sf0.01"))
    totals = totals_by_source(allocation_df).values()
    assert all(abs(target - taken) <= 0.5 for target, taken in totals)
    assert sum(target for target, _ in totals) == pytest.approx(
        allocation_df.select(F.sum("size")).first()[0]
    )
    assert allocation_df.filter("taken NOT BETWEEN 0 AND 3 * size").count() == 0


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, "a", 0), (3, None, -4)]])
def test_handles_input_without_tokens(spark, rows):
    docs_df = frame(spark, SIZED, rows)
    allocation_df = allocate_tokens(
        docs_df, assign_cyclic_weights(docs_df, [1]), F.col("tokens")
    )
    assert collect_rows(allocation_df, "size", "target", "taken") == [(0, 0, 0)] * len(
        rows
    )
