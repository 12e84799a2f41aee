from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    Documents,
    documents,
    edge_case_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import jaccard, queries
from tickmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tickmart.operators.sizing import get_broadcast_threshold


def reference_clusters(
    rows: Documents, shingle_size: int = 5, threshold_percent: int = 80
) -> Counter:
    def build_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in tokenize_words(text)]
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets, clusters = [build_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            clusters[i] != clusters[j]
            and left & right
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    members = {
        cluster: [
            row[0] for row, row_cluster in zip(rows, clusters) if row_cluster == cluster
        ]
        for cluster in clusters
    }
    min_doc_ids = {
        cluster: min(set(ids) - {None}, default=None)
        for cluster, ids in members.items()
    }
    return Counter(
        (row[0], len(shingles), min_doc_ids[cluster], len(members[cluster]))
        for row, shingles, cluster in zip(rows, shingle_sets, clusters)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.random()}"
    return " ".join(words)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    components_df = similarity_components(
        with_conflicting_columns(documents(spark, edge_case_documents()))
    )
    assert Counter(collect_rows(components_df)) == reference_clusters(
        edge_case_documents()
    )


def test_sample_corpus_components_match_brute_force(spark):
    components_df = queries.jaccard_components(spark, sample_data_dir("sf0.001"))
    assert Counter(collect_rows(components_df)) == reference_clusters(
        sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = random_text(0, 200).split()
    rows = [
        (doc_id, " ".join(words[: num_shingles + 4]))
        for doc_id, num_shingles in enumerate([125, 100, 80, 63])
    ]
    assert collect_sorted_rows(
        similarity_components(documents(spark, rows)), "doc_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 0), (3, 3)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 60, 3), SimilarityConfig(2, 20, 1)]
)
def test_long_posting_lists_cause_no_missed_matches(spark, similarity):
    rows = [
        (doc_id, random_text(doc_id, 4 + doc_id % 9, vocabulary=22))
        for doc_id in range(500)
    ]
    expected = reference_clusters(rows, similarity.shingle_words, similarity.percent)
    assert 20 < len({component for _, _, component, _ in expected}) < 480
    assert (
        Counter(collect_rows(similarity_components(documents(spark, rows), similarity)))
        == expected
    )


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark):
    rows = [
        (doc_id, random_text(doc_id, 3 + doc_id % 6, vocabulary=12))
        for doc_id in range(150)
    ]
    shingle_sets = [frozenset(text.split()) for _, text in rows]
    expected = [
        (right_id, left_id, len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if shingle_sets.index(left) == left_id
        and shingle_sets.index(right) in (left_id, right_id)
    ]
    pairs_df = find_similar_pairs(
        documents(spark, [*rows, (None, rows[0][1]), (200, None), (201, "")]),
        SimilarityConfig(1, 75),
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        pair for pair in expected if pair[2] >= 0.75
    )


def test_extra_prefix_orderings_prune_false_positives_and_keep_true_matches():
    def check_prefix_overlaps(seed: int, overlap: int) -> list[bool]:
        shingles = np.random.default_rng(seed).integers(
            2**63, size=180 - overlap, dtype=np.uint64
        )
        summaries = [
            jaccard._summarize_shingle_set(hashes, b"\1" * 90, SimilarityConfig())
            for hashes in (shingles[:90], shingles[-90:])
        ]
        left_prefixes, right_prefixes = (
            [summary["prefix"], *summary["other_prefixes"]] for summary in summaries
        )
        return [
            bool(set(left) & set(right))
            for left, right in zip(left_prefixes, right_prefixes)
        ]

    assert all(all(check_prefix_overlaps(seed, overlap=80)) for seed in range(200))
    false_positives = np.array(
        [check_prefix_overlaps(seed, overlap=2) for seed in range(200)]
    )
    assert false_positives.all(axis=1).sum() < false_positives[:, 0].sum() / 4


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    cluster_like, monkeypatch
):
    pair_counts, original_verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    rows = [
        (doc_id, apply_random_edits(random_text(0, 150), doc_id, doc_id % 3))
        for doc_id in range(1500)
    ]
    assert set(
        collect_rows(
            similarity_components(documents(cluster_like, rows)), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 3 * len(rows)


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each posting list join."""
    row_counts = []
    original_filter = jaccard._worth_verifying
    monkeypatch.setattr(
        jaccard,
        "_worth_verifying",
        lambda joined_df: row_counts.append(joined_df.count())
        or original_filter(joined_df),
    )
    return row_counts


def test_documents_sharing_only_a_template_are_never_joined(cluster_like, joined_rows):
    rows = [
        (doc_id, f"{random_text(-1, 104)} {random_text(doc_id + 2, 15)}")
        for doc_id in range(2000)
    ]
    assert collect_rows(
        similarity_components(documents(cluster_like, rows)), "max(component_size)"
    ) == [(1,)]
    assert sum(joined_rows) == 0


def test_join_size_stays_linear_for_templated_documents_of_varying_length(
    cluster_like, joined_rows
):
    body_lengths = [5 + doc_id % 26 for doc_id in range(2000)]
    rows = [
        (
            doc_id,
            f"{random_text(-1, 104)} p{doc_id} {random_text(doc_id + 2, length - 1)}",
        )
        for doc_id, length in enumerate(body_lengths)
    ]
    duplicates_df = similarity_components(documents(cluster_like, rows)).filter(
        "component_size > 1"
    )
    assert collect_sorted_rows(duplicates_df, "doc_id", "component_id") == [
        (doc_id, 0) for doc_id, length in enumerate(body_lengths) if length <= 20
    ]
    assert sum(joined_rows) < 10 * len(rows)


def broadcast_sizes(plan) -> list[int]:
    """Return the in-memory size in bytes of every broadcast in an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return broadcast_sizes(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return broadcast_sizes(plan.plan())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    node_sizes = (
        [plan.metrics().apply("dataSize").value()]
        if node_name == "BroadcastExchange"
        else []
    )
    return node_sizes + [size for child in children for size in broadcast_sizes(child)]


def test_shingle_sets_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, monkeypatch
):
    sizes, original_verify = [], jaccard._verify

    def verify_spy(*args):
        edges_df = original_verify(*args)
        edges_df.collect()
        sizes.extend(broadcast_sizes(edges_df._jdf.queryExecution().executedPlan()))
        return edges_df

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", f"'{random_text(0, 2000)} end' || id AS text"
    )
    assert set(collect_rows(similarity_components(docs), "component_id")) == {(0,)}
    assert max(sizes) <= get_broadcast_threshold(docs) < 1000 * 2000 * 8


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    retained_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")
    ]
    assert retained_ids == [None, -(2**62), 1, 2, 3, 4, 6, 7, 9, 9, 10, 11, 2**62]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert similarity_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
