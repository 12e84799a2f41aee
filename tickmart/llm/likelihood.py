"""Score documents by marginal probability under a subword lattice model, alongside a unigram word baseline.

The pieces and their initial weights come from an existing vocabulary. Fitting counts the words in the corpus and
then adapts the weights by expectation-maximisation (EM), with one lattice per distinct word; the set of pieces never
changes. Scoring scans the texts once. The most frequent words, up to a size limit in bytes, are broadcast with their
counts and scores. Rare words are scored locally in each partition, and their counts are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays
from tickmart.llm.lattice import END_PIECE_ID, LATTICE_BYTES, PieceModel, PieceTrie
from tickmart.llm.long_words import edge_uses, log_marginals
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import (
    observe_metrics,
    materialize_to_parquet,
    working_tables,
)

# Expected counts are summed as integer multiples of this unit, so the result does not depend on summation order.
_EXPECTED_COUNT_UNIT = 2.0**-16
# Size of a broadcast word excluding its text: an offset, a count and two scores.
_WORD_OVERHEAD_BYTES = 28
_SCORE_COLUMNS = ("score", "vocabulary_score")
_SCORES_DDL = ", ".join(f"{name} double" for name in _SCORE_COLUMNS)


class LatticeModel(NamedTuple):
    """The original ``vocabulary``, its ``fitted`` log probabilities, a ``(word, count)`` table and corpus totals."""

    vocabulary: PieceModel
    fitted: np.ndarray
    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of all texts, and each text's offsets into them."""
    words = arrays.split_words(pc.ascii_lower(texts))
    return arrays.words_to_array(words), words.offsets


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the token counts of each block. The end-of-text token is represented by the empty word."""
    for block in arrays.iter_blocks(batches, "text"):
        tokens = pa.concat_arrays(
            [_split_lowercase_words(block["text"])[0], pa.repeat(b"", len(block))]
        )
        yield pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])


def _expected_piece_counts(
    counts: DataFrame, get_trie: Callable[[], PieceTrie], log_probs: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece over all segmentations of the counted words (the E-step)."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = np.zeros(len(log_probs))
        for block in arrays.iter_blocks(batches, "word", LATTICE_BYTES):
            for piece_ids, edge_counts in edge_uses(
                get_trie(), block["word"], log_probs, block["count"].to_numpy()
            ):
                units += np.bincount(
                    piece_ids, np.rint(edge_counts / _EXPECTED_COUNT_UNIT), len(units)
                )
        yield pa.record_batch(
            {"piece": np.flatnonzero(units), "units": units[units > 0]}
        )

    totals = (
        arrays.map_batches(counts, sum_partition, "piece long, units double")
        .groupBy("piece")
        .sum("units")
    )
    piece_ids, units = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(piece_ids, units, len(log_probs)) * _EXPECTED_COUNT_UNIT


def fit_lattice_model(
    docs: DataFrame, vocabulary: PieceModel, steps: int = 2
) -> LatticeModel:
    """Count the tokens of every full ``text`` and fit the vocabulary's weights with ``steps`` EM iterations.

    The vocabulary's weights are both the initial values and the prior, worth one pseudo-count per piece; with no
    steps or no rows they are unchanged. A null text is treated as empty and contributes only its end-of-text token.
    Duplicate rows are each counted, and other columns are ignored.
    """
    partial_counts = arrays.map_batches(
        docs.select("text"), _count_tokens, "word binary, count long"
    )
    token_counts, metrics = observe_metrics(
        partial_counts.groupBy("word").agg(F.expr("sum(count) AS count")),
        texts="coalesce(sum(if(length(word) = 0, count, 0)), 0)",
        tokens="coalesce(sum(count), 0)",
        distinct_tokens="count(*)",
    )
    counts = materialize_to_parquet(token_counts).filter("length(word) > 0")
    get_trie = arrays.cache_per_worker(docs.sparkSession, PieceTrie, vocabulary.pieces)
    fitted = vocabulary.log_probs
    for _ in range(steps):
        piece_counts = _expected_piece_counts(counts, get_trie, fitted) + len(
            fitted
        ) * np.exp(vocabulary.log_probs)
        piece_counts[END_PIECE_ID] += metrics.get["texts"]
        fitted = np.log(piece_counts / piece_counts.sum())
    return LatticeModel(vocabulary, fitted, counts, **metrics.get)


class _WordScorer:
    """Compute the log10 marginal probabilities of words, with one row per entry of ``_SCORE_COLUMNS``."""

    def __init__(self, pieces: list[bytes], *models: np.ndarray):
        self._trie = PieceTrie(pieces)
        self._models = models
        self.end_scores = np.array(
            [log_probs[END_PIECE_ID] for log_probs in models]
        ) / math.log(10)

    def __call__(self, words: pa.Array) -> np.ndarray:
        blocks = arrays.iter_blocks(
            [pa.record_batch({"word": words})], "word", LATTICE_BYTES
        )
        scores = [
            log_marginals(self._trie, block["word"], *self._models) for block in blocks
        ]
        return np.hstack([np.empty((len(self._models), 0)), *scores]) / math.log(10)


def _common_word_threshold(counts: DataFrame, max_bytes: int) -> float:
    """Return a count threshold such that the words reaching it fit in ``max_bytes``, using a 500-bin histogram."""
    bins = counts.groupBy(F.expr("floor(8 * log2(count))")).agg(
        F.expr("min(count) AS least"),
        F.expr(f"sum(length(word) + {_WORD_OVERHEAD_BYTES}) AS size"),
    )
    rows = sorted(bins.select("least", "size").collect(), reverse=True)
    cum_sizes = accumulate(size for _, size in rows)
    return min(
        (
            min_count
            for (min_count, _), size in zip(rows, cum_sizes)
            if size <= max_bytes
        ),
        default=math.inf,
    )


def _score_block(
    texts: pa.Array, common_words: pa.RecordBatch, scorer: _WordScorer
) -> list:
    """Return each text's word count, baseline contribution from common words, rare words and lattice scores."""
    words, offsets = _split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    indices = pc.index_in(common_words["word"], distinct_words)
    matched = common_words.filter(indices.is_valid())
    indices = indices.drop_null().to_numpy()
    log_counts = np.zeros(len(distinct_words))
    scores = np.empty((len(_SCORE_COLUMNS), len(distinct_words)))
    log_counts[indices] = np.log10(matched["count"].to_numpy() + 1)
    scores[:, indices] = [matched[name] for name in _SCORE_COLUMNS]
    is_rare = log_counts == 0
    scores[:, is_rare] = scorer(distinct_words.filter(is_rare))

    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rare_indices = np.flatnonzero(is_rare[word_ids])
    log_count, *totals = (
        np.bincount(rows, x[word_ids], len(texts)).astype(float)
        for x in (log_counts, *scores)
    )
    rare_words = arrays.lists(
        words.take(rare_indices), np.searchsorted(rare_indices, offsets)
    )
    return [
        np.diff(offsets),
        log_count,
        rare_words,
        *(total + end for total, end in zip(totals, scorer.end_scores)),
    ]


def score_documents(
    docs: DataFrame, model: LatticeModel, broadcast_bytes: int = 2**24
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probabilities of its full, ASCII-lowercased text.

    ``score`` sums over all segmentations under the fitted weights, and ``vocabulary_score`` under the original ones.
    ``base_score`` uses word counts with add-one smoothing. ``n_tokens`` counts the words plus the end-of-text token,
    and ``n_known`` those seen during fitting. ``surprise`` is the negated ``score`` per token, which is comparable
    across text lengths. ``broadcast_bytes`` limits the size of the common-word table and does not affect results.

    A null text is treated as empty, so only its end-of-text token is scored. Rows are scored independently, so ids
    may be null or duplicated, and identical texts get identical scores. A text without spaces is a single word and is
    marginalised exactly, whatever its length. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    vocabulary = model.vocabulary
    get_scorer = arrays.cache_per_worker(
        spark, _WordScorer, vocabulary.pieces, model.fitted, vocabulary.log_probs
    )
    is_common = F.col("count") >= _common_word_threshold(model.counts, broadcast_bytes)
    common_df = model.counts.filter(is_common).selectExpr("*", "word AS letters")
    scored_words = arrays.with_computed_columns(
        common_df, "letters", _SCORES_DDL, lambda words: get_scorer()(words)
    ).toArrow()
    get_common = arrays.cache_per_worker(spark, arrays.one_batch, scored_words)

    with working_tables(spark) as materialize:
        schema = f"n_words long, log_count double, rare array<binary>, {_SCORES_DDL}"
        texts = docs.select("doc_id", "text")
        scored = arrays.with_computed_columns(
            texts,
            "text",
            schema,
            lambda block: _score_block(block, get_common(), get_scorer()),
        )
        scored = materialize(
            scored.selectExpr(
                "*", "size(rare) AS n_rare", "monotonically_increasing_id() AS number"
            )
        )
        rare_words = scored.selectExpr("number", "explode(rare) AS word")
        matches = skew_aware_join(
            rare_words, model.counts.filter(~is_common), ["word"], "number", "inner"
        ).groupBy("number")
        rare_totals = matches.agg(
            F.expr("count(*) AS n_found"),
            F.expr("sum(log10(count + 1)) AS found_log_count"),
        )
        log_numerator = (
            f"log_count + coalesce(found_log_count, 0) + log10({model.texts + 1})"
        )
        scores = scored.join(rare_totals, "number", "left").selectExpr(
            "doc_id",
            "n_words + 1 AS n_tokens",
            f"n_words - n_rare + coalesce(n_found, 0) + {min(model.texts, 1)} AS n_known",
            f"{log_numerator} - (n_words + 1) * log10({model.tokens + model.distinct_tokens + 1}) AS base_score",
            *_SCORE_COLUMNS,
            "-score / (n_words + 1) AS surprise",
        )
        return materialize_to_parquet(scores)
