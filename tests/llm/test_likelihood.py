from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    Documents,
    documents,
    edge_case_documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import corpus, long_words, queries
from tickmart.llm.lattice import (
    END_PIECE_ID,
    PieceModel,
    PieceTrie,
    build_piece_model,
    read_piece_model,
)
from tickmart.llm.likelihood import fit_lattice_model, score_documents

# Synthetic test vocabulary.
WEIGHTS = {
    " ": 5,
    "a": 9,
    "b": 4,
    " a": 7,
    "ab": 3,
    "AB": 1,
    " ab": 2,
    "bab": 2,
    "é": 1,
    "xx": 1,
}
SMALL = build_piece_model(
    (piece.encode(), math.log(weight)) for piece, weight in WEIGHTS.items()
)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def segmentations(word: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if piece and word.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word[len(piece) :], pieces)
            )


def make_text_scorer(model: PieceModel):
    log_probs = dict(zip(model.pieces, model.log_probs.tolist()))
    max_piece_length = max(map(len, model.pieces))

    @cache
    def score_token(token: bytes) -> float:
        word, forward_scores = b" " + token, [0.0]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - max_piece_length, 0), end)
                if word[start:end] in log_probs
            ]
            path_scores = [
                forward_scores[start] + log_probs[word[start:end]] for start in starts
            ]
            forward_scores.append(
                max(path_scores)
                + math.log(
                    sum(math.exp(score - max(path_scores)) for score in path_scores)
                )
            )
        return forward_scores[-1] if token else log_probs[b""]

    return lambda text: math.fsum(map(score_token, tokenize(text))) / math.log(10)


def reference_baseline_scores(rows: Documents, train_rows: Documents) -> list[tuple]:
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    counts_per_doc = [[counts[token] for token in tokenize(text)] for _, text in rows]
    return [
        (
            len(doc_counts),
            np.count_nonzero(doc_counts),
            np.log10((np.array(doc_counts) + 1) / total).sum(),
        )
        for doc_counts in counts_per_doc
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    words = [b"a", b"abab", b"babab", "bé?".encode(), b"xxxxxxx"]
    lattice = PieceTrie(SMALL.pieces).lattice(pa.array(words))
    paths = [list(segmentations(b" " + word, SMALL.pieces)) for word in words]
    path_probs = [
        [math.exp(SMALL.log_probs[path].sum()) for path in word_paths]
        for word_paths in paths
    ]
    assert len(paths[-1]) == 21
    assert np.exp(lattice.log_marginals(SMALL.log_probs)[0]) == pytest.approx(
        list(map(sum, path_probs)), rel=1e-12, abs=0
    )


def test_em_step_counts_pieces_across_all_segmentations(spark):
    rows = [(1, "abab BAB"), (2, "abab"), (3, None)]
    piece_counts = len(SMALL.pieces) * np.exp(SMALL.log_probs)
    piece_counts[END_PIECE_ID] += len(rows)
    for word in (b" abab", b" bab", b" abab"):
        paths = list(segmentations(word, SMALL.pieces))
        path_probs = np.exp([SMALL.log_probs[path].sum() for path in paths])
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(piece_counts, path, posterior)
    fitted_log_probs = fit_lattice_model(documents(spark, rows), SMALL, steps=1).fitted
    assert np.exp(fitted_log_probs) == pytest.approx(
        piece_counts / piece_counts.sum(), rel=1e-4
    )


def sum_piece_counts(edge_counts, model: PieceModel) -> np.ndarray:
    return sum(
        np.bincount(piece_ids, counts, len(model.pieces))
        for piece_ids, counts in edge_counts
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.text("abxé?", min_size=1, max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_segmented_lattice_matches_full_lattice_for_any_segment_size(
    texts, segment_bytes
):
    trie = PieceTrie(SMALL.pieces)
    words = pa.array(texts, pa.binary())
    counts = np.arange(len(texts)) + 1
    full_lattice = trie.lattice(words)
    segmented_lattice = long_words.LongWords(trie, words, segment_bytes)
    assert segmented_lattice.log_marginals(SMALL.log_probs)[0] == pytest.approx(
        full_lattice.log_marginals(SMALL.log_probs)[0], 1e-12
    )
    expected = sum_piece_counts(
        [(full_lattice.pieces, full_lattice.edge_uses(SMALL.log_probs, counts))], SMALL
    )
    assert sum_piece_counts(
        segmented_lattice.edge_uses(SMALL.log_probs, counts), SMALL
    ) == pytest.approx(expected, 1e-9)


@pytest.mark.parametrize(
    "letters, length", [(b"-", 2**23), (b"0123456789abcdef", 2**21)]
)
def test_very_long_word_is_fully_segmented_with_bounded_memory(letters, length):
    model = read_piece_model(corpus.tokenizer_path(corpus.PIECE_VOCABULARY))
    # Synthetic test word.
    word = (
        np.random.default_rng(0)
        .choice(np.frombuffer(letters, np.uint8), length)
        .tobytes()
    )
    trie = PieceTrie(model.pieces)
    words = pa.array([word])
    tracemalloc.start()
    try:
        piece_counts = sum_piece_counts(
            long_words.edge_uses(trie, words, model.log_probs, np.array([3])), model
        )
        assert tracemalloc.get_traced_memory()[1] < 40 * length
    finally:
        tracemalloc.stop()
    assert piece_counts @ list(map(len, model.pieces)) == pytest.approx(
        3 * (length + 1)
    )


def test_texts_without_spaces_are_fitted_and_scored_without_truncation(spark):
    rng = random.Random(0)
    segment_bytes = long_words.SEGMENT_BYTES
    # Synthetic test texts.
    words = [
        "".join(rng.choices("abxé", k=length))
        for length in (segment_bytes // 2, segment_bytes, 3 * segment_bytes, 150_000)
    ]
    runs = [
        "x" * length
        for length in (segment_bytes, segment_bytes + 1, 2 * segment_bytes - 1, 9001)
    ]
    rows = list(enumerate([*words, " ".join(words[:3]), *runs]))
    model = fit_lattice_model(documents(spark, rows), SMALL, steps=1)
    tokens = pa.array([word for _, text in rows for word in text.split()], pa.binary())
    full_lattice = PieceTrie(SMALL.pieces).lattice(tokens)
    piece_counts = sum_piece_counts(
        [
            (
                full_lattice.pieces,
                full_lattice.edge_uses(SMALL.log_probs, np.ones(len(tokens))),
            )
        ],
        SMALL,
    )
    piece_counts += len(SMALL.pieces) * np.exp(SMALL.log_probs)
    piece_counts[END_PIECE_ID] += len(rows)
    # Fitting rounds each edge's expected count to the nearest 1/65,536.
    rounding_tolerance = (
        np.bincount(full_lattice.pieces, minlength=len(piece_counts)) * 2.0**-17
    )
    assert np.allclose(
        np.exp(model.fitted) * piece_counts.sum(),
        piece_counts,
        rtol=1e-5,
        atol=rounding_tolerance,
    )
    fitted_scorer = make_text_scorer(PieceModel(SMALL.pieces, model.fitted))
    actual = collect_sorted_rows(
        score_documents(documents(spark, rows), model, broadcast_bytes=20_000),
        "doc_id",
        "score",
    )
    assert actual == [
        pytest.approx((doc_id, fitted_scorer(text)), rel=1e-9) for doc_id, text in rows
    ]


def test_piece_models_are_normalized_and_have_byte_fallback():
    stored_model = read_piece_model(corpus.tokenizer_path(corpus.PIECE_VOCABULARY))
    for model in (SMALL, stored_model):
        assert (
            np.exp(model.log_probs).sum() == pytest.approx(1)
            and model.pieces[END_PIECE_ID] == b""
        )
        assert {b" ", b"\x00", b"\xff"} <= set(model.pieces) and not {
            b"A",
            b"\n",
            b"  ",
        } & set(model.pieces)
    small_log_probs, stored_log_probs = (
        dict(zip(model.pieces, model.log_probs)) for model in (SMALL, stored_model)
    )
    assert (
        small_log_probs[b"ab"] == pytest.approx(small_log_probs[b"b"])
        and stored_log_probs[b" the"] > stored_log_probs[b" device"]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_handles_edge_cases_and_conflicting_columns_at_any_broadcast_size(
    cluster_like, broadcast_bytes
):
    rows = edge_case_documents()
    train_rows = [row for row in rows if row[0] not in (6, 8, 10, 11)]
    model = fit_lattice_model(
        with_conflicting_columns(documents(cluster_like, train_rows)), SMALL
    )
    scored_df = score_documents(
        with_conflicting_columns(documents(cluster_like, rows)), model, broadcast_bytes
    )
    fitted_scorer = make_text_scorer(PieceModel(SMALL.pieces, model.fitted))
    unfitted_scorer = make_text_scorer(SMALL)
    unmatched_rows = collect_rows(
        scored_df, "string(doc_id)", "* EXCEPT (doc_id, surprise)"
    )
    for (doc_id, text), baseline in zip(
        rows, reference_baseline_scores(rows, train_rows)
    ):
        expected = pytest.approx(
            (*baseline, fitted_scorer(text), unfitted_scorer(text)), rel=1e-9
        )
        unmatched_rows.remove(
            next(
                row
                for row in unmatched_rows
                if str(row[0]) == str(doc_id) and row[1:] == expected
            )
        )
    assert not unmatched_rows


def test_sample_corpus_matches_reference_and_fitting_improves_held_out_likelihood(
    spark,
):
    rows = sorted(sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    unfitted_scorer = make_text_scorer(
        read_piece_model(corpus.tokenizer_path(corpus.PIECE_VOCABULARY))
    )
    train_tokens = sum(len(tokenize(text)) for _, text in train_rows)
    scored_df = queries.lattice_scores(spark, sample_data_dir("sf0.001"))
    columns = [
        "doc_id",
        "int(held_out)",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "vocabulary_score",
    ]
    for actual, row, baseline in zip(
        collect_sorted_rows(scored_df, *columns),
        rows,
        reference_baseline_scores(rows, train_rows),
        strict=True,
    ):
        expected = (
            row[0],
            int(row not in train_rows),
            train_tokens,
            *baseline,
            unfitted_scorer(row[1]),
        )
        assert actual == pytest.approx(expected, rel=1e-9)
    assert collect_rows(
        scored_df.filter("held_out"), "sum(score) > 0.8 * sum(vocabulary_score)"
    ) == [(True,)]


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    rng = random.Random(0)
    vocabulary = read_piece_model(corpus.tokenizer_path(corpus.PIECE_VOCABULARY))
    held_out_texts = [text for _, text in rows[150:] if len(text) > 500]
    # The shuffled texts are synthetic test data.
    texts = [
        *held_out_texts,
        *("".join(rng.sample(text, len(text))) for text in held_out_texts),
    ]
    model = fit_lattice_model(documents(spark, rows[:150]), vocabulary)
    scored_df = score_documents(documents(spark, list(enumerate(texts))), model)
    original_scores, shuffled_scores = np.array(
        collect_sorted_rows(scored_df, "doc_id", "score")
    )[:, 1].reshape(2, -1)
    assert (original_scores > shuffled_scores).all()


def test_handles_empty_input(spark):
    model = fit_lattice_model(documents(spark, []), SMALL)
    assert model.fitted == pytest.approx(SMALL.log_probs)
    assert score_documents(documents(spark, []), model).collect() == []
    scored_df = score_documents(documents(spark, [(1, "ab")]), model)
    assert collect_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score < 0"
    ) == [(2, 0, 0, True)]
