"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad Click Prediction: a View
from the Trenches", 2013). A fifth of the sample is held out to calibrate the softmax temperature (Guo et al.,
"On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import arrays
from tickmart.llm.text import unpack_row, pack_row
from tickmart.operators.materialize import working_tables

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 3
# A feature index and its row index within the block pack into 31 bits.
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_BYTES_PER_FEATURE = 8
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Small blocks keep the n-grams in the CPU cache while they are sorted.
_BLOCK_BYTES = 2**16
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sample size limits.

    The sample has at most ``sample_size`` documents, balanced across languages, and is capped at ``sample_bytes``
    of feature vectors. Texts are never truncated; a vector takes at most 2 MB, and at least one is always sampled.
    Only the ``most_languages`` most frequent labels are learned.
    """

    sample_size: int = 4000
    sample_bytes: int = 2**26
    most_languages: int = 256
    epochs: int = 3
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class LanguageModel(NamedTuple):
    """IDF values for all features, and a row of ``weights`` for each of the ``features`` with a non-zero weight."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, feature, count)`` for the hashed n-grams of lowercased texts, sorted by row; nulls have none."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    characters = arrays.code_points(arrays.flatten_bytes(padded)[0])
    lengths = pc.utf8_length(padded).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths)
    hashes = np.zeros(len(characters) + 1, np.uint32)
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ characters[offset:]
        ) * _NGRAM_HASH_MULTIPLIER
        keys.append(
            (rows[offset:] | hashes >> 32 - _FEATURE_BITS)[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    bounds = arrays.run_boundaries(keys)
    distinct_keys = keys[bounds[:-1]].astype(np.int32)
    return (
        distinct_keys >> _FEATURE_BITS,
        distinct_keys & _NUM_FEATURES - 1,
        np.diff(bounds),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return TF-IDF as ``(row, feature, value)``, with sublinear term frequencies and L2-normalised rows."""
    rows, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        rows,
        features,
        (values / np.sqrt(np.bincount(rows, values**2))[rows]).astype(np.float32),
    )


def _text_if_has_letter() -> Column:
    """Return the text if it contains a letter, otherwise null."""
    return F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text")).alias(
        "text"
    )


def _compute_idf(texts: DataFrame, n_documents: int) -> np.ndarray:
    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for block in arrays.iter_blocks(batches, "text", _BLOCK_BYTES):
            np.add.at(counts, _count_ngrams(block["text"])[1], 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = arrays.map_batches(
        texts.select("text"), count_documents, "feature long, documents long"
    )
    features, doc_frequencies = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    counts = np.zeros(_NUM_FEATURES)
    counts[features.to_numpy()] = doc_frequencies.to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + counts))).astype(np.float32)


def _draw_sample(
    labelled: DataFrame,
    counts: dict[str, int],
    idf: np.ndarray,
    training: TrainingConfig,
) -> pa.Table:
    """Sample distinct texts as sparse vectors, in deterministic pseudorandom order, up to the ``training`` limits."""

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows, features, values = _tf_idf(texts, idf)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [arrays.lists(features, offsets), arrays.lists(values, offsets)]

    lang_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    # The document's approximate rank in a random permutation of the documents in its language.
    random_rank = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) / 2**52 * lang_count
    )
    candidates = labelled.withColumn("turn", random_rank).filter(
        F.col("turn") < training.sample_size / len(counts)
    )
    deduplicated = candidates.groupBy("text", "lang").agg(F.min("turn").alias("turn"))
    sample = arrays.with_computed_columns(
        deduplicated,
        "text",
        "features array<int>, values array<float>",
        vectorize,
        _BLOCK_BYTES,
    )
    with working_tables(labelled.sparkSession) as materialize:
        sample = materialize(
            sample.withColumn("size", _BYTES_PER_FEATURE * F.size("features"))
        )
        ranked_sizes = (
            sample.orderBy("turn", "lang")
            .select("turn", "size")
            .limit(training.sample_size)
            .collect()
        )
        count = max(
            sum(
                total <= training.sample_bytes
                for total in accumulate(size for _, size in ranked_sizes)
            ),
            1,
        )
        max_rank = max((rank for rank, _ in ranked_sizes[:count]), default=0)
        return (
            sample.filter(F.col("turn") <= max_rank)
            .orderBy("turn", "lang")
            .limit(count)
            .toArrow()
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


# Feature indices, feature values and the language index.
Example = tuple[np.ndarray, np.ndarray, int]


def fit_ftrl(
    examples: list[Example], shape: tuple[int, int], training: TrainingConfig
) -> np.ndarray:
    """Fit weights by feature and language. A weight whose accumulated gradient is within the L1 penalty is exactly 0."""
    linear = np.zeros(shape, np.float32)
    squared_grads = np.zeros(shape, np.float32)

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        quadratic = (
            training.smoothing + np.sqrt(n)
        ) / training.learning_rate + training.l2
        return (np.clip(z, -training.l1, training.l1) - z) / quadratic

    for features, values, language in examples * training.epochs:
        old_z = linear[features]
        old_n = squared_grads[features]
        weights = compute_weights(old_z, old_n)
        errors = _softmax(values @ weights)
        errors[language] -= 1
        gradient = np.outer(values, errors)
        squared_grads[features] = new_n = old_n + gradient**2
        linear[features] = (
            old_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / training.learning_rate * weights
        )
    return compute_weights(linear, squared_grads)


def calibrate_temperature(logits: np.ndarray, languages: list[int]) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed by one pseudo-example so that an error-free sample does not make the model overconfident.
    """
    if not languages:
        return 1.0
    label_smoothing = 1 / (len(languages) + 1)
    targets = (
        np.eye(logits.shape[1])[languages] * (1 - label_smoothing)
        + label_smoothing / logits.shape[1]
    )
    losses = [
        -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and a ``text`` containing a letter.

    Features come only from the text; ``doc_id``, which may be null, is used for sampling. Duplicate texts all count
    toward document frequencies but are sampled at most once. If no rows qualify, the model has no languages.
    """
    labelled = docs.select("doc_id", "lang", _text_if_has_letter()).filter(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    top_languages = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(training.most_languages)
    )
    counts = dict(sorted(top_languages.collect()))
    if not counts:
        return LanguageModel([], np.empty(0), np.empty(0), np.empty(0), 1.0)
    languages = list(counts)
    idf = _compute_idf(labelled, sum(counts.values()))
    sample = _draw_sample(labelled, counts, idf, training)
    seen_features = np.sort(pc.unique(pc.list_flatten(sample["features"])).to_numpy())

    train_set = []
    calibration_set = []
    example_counts = dict.fromkeys(languages, 0)
    for features, values, language in zip(
        sample["features"], sample["values"], sample["lang"].to_pylist()
    ):
        example_counts[language] += 1
        example = (
            np.searchsorted(seen_features, features.values.to_numpy()),
            values.values.to_numpy(),
            languages.index(language),
        )
        (
            train_set
            if example_counts[language] % _CALIBRATION_STRIDE
            else calibration_set
        ).append(example)
    weights = fit_ftrl(train_set, (len(seen_features), len(languages)), training)
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration_set],
        np.float64,
    )
    temperature = calibrate_temperature(
        logits, [language for *_, language in calibration_set]
    )
    is_nonzero = weights.any(axis=1)
    return LanguageModel(
        languages, idf, seen_features[is_nonzero], weights[is_nonzero], temperature
    )


class _Predictor:
    def __init__(self, model: LanguageModel):
        self._model = model
        self._slots = np.full(_NUM_FEATURES, len(model.features), np.int32)
        self._slots[model.features] = np.arange(len(model.features))
        self._weights = np.pad(model.weights, ((0, 1), (0, 0))).T.copy()

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        rows, features, values = _tf_idf(texts, self._model.idf)
        slots = self._slots[features]
        logits = np.stack(
            [
                np.bincount(rows, values * weights[slots], len(texts))
                for weights in self._weights
            ],
            1,
        )
        probs = _softmax(logits / self._model.temperature)
        has_text = texts.is_valid()
        predictions = pa.array(self._model.languages).take(probs.argmax(axis=1))
        return [
            pc.if_else(has_text, predictions, UNDETERMINED),
            pc.if_else(has_text, probs.max(axis=1), 0.0),
        ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, computed from each full text without a shuffle.

    Texts that are null or contain no letter get ``und`` with a score of 0, as do all texts if the model has no
    languages. Ties go to the first language in code point order. Rows are scored independently, so null ids,
    duplicate ids and empty input are allowed. The new columns overwrite existing columns of the same name.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    get_predictor = arrays.cache_per_worker(
        docs.sparkSession, lambda *fields: _Predictor(LanguageModel(*fields)), *model
    )
    texts = docs.select(pack_row(), _text_if_has_letter())
    output_ddl = "lang_pred string, score double"
    predicted = arrays.with_computed_columns(
        texts, "text", output_ddl, lambda block: get_predictor()(block), _BLOCK_BYTES
    )
    return unpack_row(predicted, lang_pred=F.col("lang_pred"), score=F.col("score"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, classified as one of ``languages`` (default: all known) with at least ``min_score``."""
    predicted = identify_languages(docs.select("text", pack_row()), model)
    is_match = F.col("lang_pred").isin(languages or model.languages) & (
        F.col("score") >= min_score
    )
    return unpack_row(predicted.filter(is_match))
