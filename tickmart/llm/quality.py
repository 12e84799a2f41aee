"""A document quality classifier based on pairwise ranking (Bradley and Terry, 1952).

A document's strength is a linear function of its text features, and the probability that one document is preferred
to another is the logistic function of their difference in strength. The weights are fitted on preference pairs from
a bounded sample of labelled documents. The rejection threshold is then a quantile of all documents' strengths.

The features describe a text's shape (character classes, length, repetition) and its content (hashed byte unigrams,
byte bigrams and words).
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays
from tickmart.operators.materialize import materialize_to_parquet

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "#*$%&",
    "|<>",
    "()[]{}\"'`",
    "+-/=@\\^_~",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES],
    np.float64,
)
_PHRASE_WORDS = 5
_SHAPE_FEATURE_COUNT = 2 * (len(_BYTE_CLASSES) + 7)
_LETTER_BUCKETS = 64
_PAIR_BUCKETS = 192
_WORD_BUCKETS = 128
_FEATURE_COUNT = _SHAPE_FEATURE_COUNT + _LETTER_BUCKETS + _PAIR_BUCKETS + _WORD_BUCKETS
# There are many content features, so they are scaled down to regularise their weights more strongly.
_CONTENT_SCALE = 0.25
_PAIRS_PER_DOCUMENT = 8
_RANKING_PENALTY = 1e-2
_CALIBRATION_PENALTY = 1e-6
_NEWTON_STEPS = 50
_BINS_PER_UNIT = 256


def _shape_features(
    text: bytes, word_hashes: np.ndarray, phrase_hashes: np.ndarray
) -> np.ndarray:
    """Return ratios in [0, 1] and their square roots, which help distinguish small values from zero."""
    if not len(word_hashes):
        return np.zeros(_SHAPE_FEATURE_COUNT)
    n_words = len(word_hashes)
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = np.diff(arrays.run_boundaries(np.sort(word_hashes)))
    ratios = [
        *_BYTE_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        1 / n_words,
        1 / (1 + math.log(n_words)),
        1 - len(word_counts) / n_words,
        (word_counts.max() - 1) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        (len(phrase_hashes) + 1 - len(arrays.run_boundaries(np.sort(phrase_hashes))))
        / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return np.concatenate([ratios, np.sqrt(ratios)])


def _bucket_features(values: np.ndarray, buckets: int) -> np.ndarray:
    """Return the square root of each bucket's relative frequency: a unit vector, or zeros if ``values`` is empty."""
    return np.sqrt(np.bincount(values, minlength=buckets) / max(len(values), 1))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Content features are computed from the ASCII-lowercased UTF-8 bytes."""
    words = arrays.split_words(pc.ascii_lower(texts))
    hashes = arrays.hash_words(words)
    phrases = arrays.hash_word_windows(hashes, words.offsets, _PHRASE_WORDS)
    words_by_text = np.split(hashes, words.offsets[1:-1])
    phrases_by_text = np.split(phrases.hashes, phrases.offsets[1:-1])
    bigram_buckets = (
        arrays.mix64(np.arange(2**16, dtype=np.uint64)) % _PAIR_BUCKETS
    ).astype(np.uint8)

    def featurize(
        text: bytes | None, word_hashes: np.ndarray, phrase_hashes: np.ndarray
    ) -> np.ndarray:
        text_bytes = np.frombuffer(text.lower() if len(word_hashes) else b"", np.uint8)
        content = [
            _bucket_features(text_bytes % _LETTER_BUCKETS, _LETTER_BUCKETS),
            _bucket_features(
                bigram_buckets[text_bytes[:-1].astype(int) << 8 | text_bytes[1:]],
                _PAIR_BUCKETS,
            ),
            _bucket_features((word_hashes % _WORD_BUCKETS).astype(int), _WORD_BUCKETS),
        ]
        return np.append(
            _shape_features(text, word_hashes, phrase_hashes),
            _CONTENT_SCALE * np.concatenate(content),
        )

    return np.stack(
        [
            *map(
                featurize,
                texts.cast(pa.binary()).to_pylist(),
                words_by_text,
                phrases_by_text,
            )
        ]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a positive definite operator, to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        if (squared_norm := residual @ residual) <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def fit_strengths(
    features: np.ndarray,
    winners: np.ndarray,
    losers: np.ndarray,
    outcomes: np.ndarray | float = 1.0,
    penalty: float = _RANKING_PENALTY,
) -> np.ndarray:
    """Fit Bradley-Terry weights by minimising the logistic loss on feature differences plus a ridge penalty.

    ``winners`` and ``losers`` hold each pair's row indices, and ``outcomes`` the probability that the winner is
    preferred. Damped Newton steps work on per-document strengths, so memory does not grow with pairs times features.
    """

    def margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def sum_feature_diffs(factors: np.ndarray) -> np.ndarray:
        return (
            np.bincount(winners, factors, len(features))
            - np.bincount(losers, factors, len(features))
        ) @ features

    def loss(weights: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, margins(weights)) - outcomes * margins(weights))
            + penalty / 2 * weights @ weights
        )

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = _logistic(margins(weights))
        return _conjugate_gradients(
            lambda step: sum_feature_diffs(probs * (1 - probs) * margins(step))
            + penalty * step,
            sum_feature_diffs(outcomes - probs) - penalty * weights,
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        if np.abs(step := newton_step(weights)).max() < 1e-6:
            break
        weights = min((weights + step / 4**damping for damping in range(4)), key=loss)
    return weights


def _preference_pairs(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each majority-class document with a few from the other class, so pairs grow linearly with the sample."""
    positives = np.flatnonzero(is_good)
    negatives = np.flatnonzero(~is_good)
    pair_ids = np.arange(_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)))
    return (
        positives[pair_ids % len(positives)],
        negatives[np.random.default_rng(0).permutation(pair_ids) % len(negatives)],
    )


def _draw_sample(
    texts: DataFrame, labels: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for at most ``size`` distinct texts, sampled by hash to avoid shuffling the text."""

    def featurize_block(block: pa.Array) -> list[pa.Array]:
        features = extract_features(block).astype(np.float32)
        return [
            arrays.lists(features.ravel(), np.arange(len(block) + 1) * _FEATURE_COUNT)
        ]

    hashed = texts.withColumn("hash", F.xxhash64("text"))
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "quality = 1 AS is_good")
        .distinct()
    )
    deduplicated = (
        hashed.drop("text")
        .join(valid_labels, "doc_id")
        .groupBy("hash", "is_good")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled = hashed.join(
        F.broadcast(deduplicated.orderBy("hash", "is_good").limit(size)),
        ["doc_id", "hash"],
    )
    featurized = arrays.with_computed_columns(
        sampled, "text", "features array<float>", featurize_block
    ).distinct()
    sample = featurized.toArrow().sort_by(
        [("hash", "ascending"), ("is_good", "ascending")]
    )
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return features.reshape(-1, _FEATURE_COUNT), sample["is_good"].to_numpy()


def _strength_histogram(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted centers and document counts of non-empty bins. Features are bounded, so there are few bins."""
    bins = (
        strengths.groupBy(F.round(F.col("strength") * _BINS_PER_UNIT) / _BINS_PER_UNIT)
        .count()
        .collect()
    )
    bin_centers, counts = np.array(sorted(bins)).T
    return bin_centers, counts


def _expected_negative_count(
    bin_centers: np.ndarray,
    counts: np.ndarray,
    strengths: np.ndarray,
    is_good: np.ndarray,
) -> float:
    """Estimate how many documents in the histogram would be labelled 0, by Platt scaling of the sample's strengths."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    # Platt scaling is a Bradley-Terry fit in which every document is paired with one all-zero reference row.
    features = np.r_[[[0, 0]], np.c_[strengths, np.ones(len(strengths))]]
    rows = np.arange(len(strengths)) + 1
    slope, intercept = fit_strengths(
        features, rows, np.zeros_like(rows), targets, _CALIBRATION_PENALTY
    )
    return counts @ _logistic(-slope * bin_centers - intercept)


def _find_reject_threshold(
    bin_centers: np.ndarray, counts: np.ndarray, n_rejected: float
) -> float:
    """Return the threshold, midway between non-empty bins, whose count of rejections is closest to ``n_rejected``."""
    split_index = np.argmin(
        np.abs(np.concatenate([[0], np.cumsum(counts)]) - n_rejected)
    )
    return float(
        np.concatenate([[bin_centers[0] - 1], bin_centers, [bin_centers[-1] + 1]])[
            split_index : split_index + 2
        ].mean()
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_score: float = 0.5,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, using only features of its full text.

    ``labels`` has a ``doc_id`` and a ``quality`` of 1 or 0; the model is fitted on at most ``sample_size`` distinct
    labelled texts. The lowest-scoring ``reject_share`` of all documents are predicted 0; by default that fraction
    is estimated from the labels. Scores range from 0 to 1 and equal ``pass_score`` at that quantile.

    Null and blank texts have all-zero features. Tied documents get the same prediction, and duplicate rows are
    preserved. Null labels and labels with no matching document are ignored, and a row with a null id is scored but
    not used for fitting. Ranking requires both classes: if only label 0 occurs all scores are 0, and if label 0
    never occurs they are all 1. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    features, is_good = _draw_sample(texts, labels, sample_size)
    if is_good.all() or not is_good.any():
        scored = texts.select("doc_id", F.lit(float(is_good.all())).alias("score"))
    else:
        weights = fit_strengths(features, *_preference_pairs(is_good))

        def compute_strengths(block: pa.Array) -> list[np.ndarray]:
            return [(extract_features(block) * weights).sum(axis=1)]

        strengths = materialize_to_parquet(
            arrays.with_computed_columns(
                texts, "text", "strength double", compute_strengths
            )
        )
        bin_centers, counts = _strength_histogram(strengths)
        if reject_share is None:
            n_rejected = _expected_negative_count(
                bin_centers, counts, features @ weights, is_good
            )
        else:
            n_rejected = reject_share * counts.sum()
        odds_against = (
            F.exp(
                _find_reject_threshold(bin_centers, counts, n_rejected)
                - F.col("strength")
            )
            * (1 - pass_score)
            / pass_score
        )
        scored = strengths.select("doc_id", (1 / (1 + odds_against)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= pass_score).cast("int"))
