from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    edge_case_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows, sample_data_dir, collect_sorted_rows
from tickmart.llm import arrays, language, quality, queries
from tickmart.llm.corpus import read_corpus_table

LABEL_SCHEMA = "doc_id long, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def held_out_accuracy(predictions: list[tuple], true_labels: dict) -> float:
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, score, _ in predictions
    )
    predicted_labels = {
        doc_id: pred
        for doc_id, held_out, _, pred in predictions
        if held_out and doc_id in true_labels
    }
    return np.mean(
        [true_labels[doc_id] == pred for doc_id, pred in predicted_labels.items()]
    )


@pytest.fixture(scope="module")
def sample_docs(spark):
    return read_corpus_table(spark, sample_data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(sample_docs):
    return language.fit_language_model(
        sample_docs, language.TrainingConfig(sample_size=300)
    )


@pytest.fixture(scope="module")
def tampered_data(spark, sample_docs, tmp_path_factory):
    """Write a copy of the sample with corrupted held-out labels and languages, and with every source replaced."""
    data_dir = tmp_path_factory.mktemp("tampered")
    held_out = "crc32(binary(string(doc_id))) % 4 = 2"
    docs = sample_docs.withColumns(
        {"lang": F.expr(f"if({held_out}, 'xx', lang)"), "source": F.lit("other")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = read_corpus_table(spark, sample_data_dir("sf0.01"), "labels")
    flipped_df = labels_df.withColumn(
        "quality", F.expr(f"if({held_out}, 1 - quality, quality)")
    )
    flipped_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "guess", "table", "label", "least"),
    [
        (queries.language_ids, "lang_pred", "documents", "lang", 0.98),
        (queries.quality_scores, "predicted", "labels", "quality", 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tampered_data, query, guess, table, label, least
):
    columns = ["doc_id", "held_out", "round(score, 6)", guess]
    predictions = collect_sorted_rows(query(spark, sample_data_dir("sf0.01")), *columns)
    assert (
        held_out_accuracy(predictions, dict(sample_rows(table, "doc_id", label)))
        >= least
    )
    assert collect_sorted_rows(query(spark, tampered_data), *columns) == predictions


def test_language_id_handles_edge_case_rows(spark, model):
    rows = [*edge_case_documents(), (20, "123 ... 🙂"), (21, "東京の株価は上がった")]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = collect_rows(
        language.identify_languages(docs, model), "doc_id", "text", "lang_pred", "score"
    )
    assert [row[:2] for row in predictions] == rows
    for _, text, lang_pred, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang_pred in model.languages and score >= 0.25
        else:
            assert (lang_pred, score) == ("und", 0)
    filtered_df = language.filter_by_language(docs, model)
    assert (
        set(collect_rows(filtered_df, "score")) == {("mine",)}
        and filtered_df.filter("doc_id IN (1, 2, 3, 20, 21)").count() == 0
    )


def test_filter_keeps_only_requested_languages(sample_docs, model):
    lang_counts = Counter(
        collect_rows(
            language.filter_by_language(sample_docs, model, languages=["de"]), "lang"
        )
    )
    assert lang_counts["de",] >= 0.97 * max(
        lang_counts.total(), sample_docs.filter("lang = 'de'").count()
    )


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [
        ([], ("und", 0)),
        ([(None, "a", "en"), (2, None, "fr"), (3, "b", None)], ("en", 1)),
    ],
)
def test_model_with_zero_or_one_language(spark, labelled, expected):
    model = language.fit_language_model(
        with_conflicting_columns(
            frame(spark, "doc_id long, text string, lang string", labelled)
        )
    )
    predictions_df = language.identify_languages(documents(spark, [(1, "word")]), model)
    assert collect_rows(predictions_df, "lang_pred", "score") == [expected]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def ngram_counts(text: str) -> Counter:
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        hash_state = 0
        for character in padded[start : start + 3]:
            hash_state = (
                (hash_state ^ hash_state >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[hash_state >> 14] += 1
    return counts


def softmax(logits: list[float]) -> list[float]:
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def test_idf_and_language_scores_match_reference(spark):
    rows = [
        row
        for row in sample_rows("documents", "doc_id", "text", "lang")
        if 400 < len(row[1]) < 500
    ]
    docs = frame(spark, "doc_id long, text string, lang string", rows)
    model = language.fit_language_model(docs)
    doc_freqs = Counter(
        feature for _, text, _ in rows for feature in ngram_counts(text)
    )
    idf = {
        feature: 1 + math.log((1 + len(rows)) / (1 + count))
        for feature, count in doc_freqs.items()
    }
    assert model.idf[list(idf)] == pytest.approx(list(idf.values()))
    weights = defaultdict(float, zip(model.features.tolist(), model.weights))
    for text, lang_pred, score in collect_rows(
        language.identify_languages(docs, model), "text", "lang_pred", "score"
    ):
        tfidf = {
            feature: (1 + math.log(count)) * idf[feature]
            for feature, count in ngram_counts(text).items()
        }
        logits = sum(
            value * weights[feature] for feature, value in tfidf.items()
        ) / math.hypot(*tfidf.values())
        probs = softmax(list(logits / model.temperature))
        assert (lang_pred, score) == (
            model.languages[np.argmax(probs)],
            pytest.approx(max(probs), rel=1e-4),
        )


def test_ftrl_matches_published_per_coordinate_algorithm():
    rng = np.random.default_rng(0)
    config = language.TrainingConfig(l1=0.2, l2=0.5)
    examples = [
        (rng.permutation(9)[:4], rng.random(4, np.float32), i % 3) for i in range(30)
    ]
    linear_terms = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def compute_weight(key: tuple) -> float:
        denominator = (
            config.smoothing + math.sqrt(grad_sq_sums[key])
        ) / config.learning_rate + config.l2
        return (
            -math.copysign(
                max(abs(linear_terms[key]) - config.l1, 0), linear_terms[key]
            )
            / denominator
        )

    for features, values, label in examples * config.epochs:
        vector = dict(zip(features.tolist(), values.tolist()))
        probs = softmax(
            [
                sum(
                    vector[feature] * compute_weight((feature, class_id))
                    for feature in vector
                )
                for class_id in range(3)
            ]
        )
        for key in [(feature, class_id) for feature in vector for class_id in range(3)]:
            gradient = vector[key[0]] * (probs[key[1]] - (key[1] == label))
            sigma = (
                math.sqrt(grad_sq_sums[key] + gradient**2)
                - math.sqrt(grad_sq_sums[key])
            ) / config.learning_rate
            linear_terms[key], grad_sq_sums[key] = (
                linear_terms[key] + gradient - sigma * compute_weight(key),
                grad_sq_sums[key] + gradient**2,
            )
    expected = np.array(
        [
            [compute_weight((feature, class_id)) for class_id in range(3)]
            for feature in range(9)
        ]
    )
    assert language.fit_ftrl(examples, (9, 3), config) == pytest.approx(
        expected, abs=1e-3
    )


def test_training_sample_of_long_texts_respects_byte_limit(spark, monkeypatch):
    samples = []
    original_draw_sample = language._draw_sample
    rng = random.Random(0)
    monkeypatch.setattr(
        language,
        "_draw_sample",
        lambda *args: samples.append(original_draw_sample(*args)) or samples[0],
    )
    # Synthetic data: random characters from two large scripts, plus a label that is too rare to be learned.
    scripts = {
        "zh": list(map(chr, range(0x4E00, 0x5A00))),
        "ko": list(map(chr, range(0xAC00, 0xB800))),
    }
    rows = [
        (n, "".join(rng.choices(scripts[lang], k=50_000)), lang)
        for n, lang in enumerate(["zh", "ko"] * 20)
    ]
    docs = frame(
        spark, "doc_id long, text string, lang string", [*rows, (99, "word", "en")]
    )
    model = language.fit_language_model(
        docs, language.TrainingConfig(sample_bytes=2**22, most_languages=2)
    )
    assert 2**21 < samples[0].nbytes <= 2**22 + 100 * len(samples[0])
    assert collect_rows(
        language.identify_languages(docs, model).filter("lang_pred != lang"), "doc_id"
    ) == [(99,)]


def test_language_ties_break_alphabetically(spark, model):
    zero_weight_model = model._replace(weights=np.zeros_like(model.weights))
    predictions_df = language.identify_languages(
        documents(spark, [(1, "word")]), zero_weight_model
    )
    assert collect_rows(predictions_df, "lang_pred", "score") == [
        (min(model.languages), 1 / len(model.languages))
    ]


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        (np.array([label, 2]), np.array([1, 0.1], np.float32), label)
        for label in (0, 1) * 20
    ]
    weights = language.fit_ftrl(examples, (3, 2), language.TrainingConfig(l1=0.3))
    assert np.sign(weights).tolist() == [[1, -1], [-1, 1], [0, 0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3)) * 2
    sampled_labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.calibrate_temperature(
        3 * logits, sampled_labels.tolist()
    ) == pytest.approx(3, rel=0.1)


def test_fit_strengths_recovers_weights_from_noisy_pairwise_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    left, right = rng.normal(size=(2, 20_000, 3))
    left_wins = (left - right) @ weights + rng.logistic(size=len(left)) > 0
    indices = np.arange(len(left))
    fitted_weights = quality.fit_strengths(
        np.r_[left, right],
        indices + len(left) * ~left_wins,
        indices + len(left) * left_wins,
    )
    assert fitted_weights == pytest.approx(weights, abs=0.1)


def reference_features(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.lower().split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * quality._FEATURE_COUNT
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ratios = [
        sum(chr(byte) in byte_class for byte in data) / len(data)
        for byte_class in quality._BYTE_CLASSES
    ] + [
        1 / len(words),
        1 / (1 + math.log(len(words))),
        1 - len(set(words)) / len(words),
        (max(Counter(words).values()) - 1) / len(words),
        sum(left == right for left, right in pairwise(words)) / len(words),
        (len(ngrams) - len(set(ngrams))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    byte_bigrams = np.array(
        [256 * left + right for left, right in pairwise(data.lower())], np.uint64
    )
    word_hashes = arrays.hash_words(arrays.split_words(pa.array(words)))
    features = ratios + [math.sqrt(ratio) for ratio in ratios]
    for num_buckets, values in {
        64: data.lower(),
        192: arrays.mix64(byte_bigrams),
        128: word_hashes,
    }.items():
        counts = Counter(int(value) % num_buckets for value in values)
        features += [
            math.sqrt(counts[bucket] / max(len(values), 1)) * quality._CONTENT_SCALE
            for bucket in range(num_buckets)
        ]
    return features


def test_quality_scores_match_reference_features_and_fitted_weights(spark, monkeypatch):
    fitted_weights = []
    original_fit = quality.fit_strengths
    monkeypatch.setattr(
        quality,
        "fit_strengths",
        lambda *args: fitted_weights.append(original_fit(*args)) or fitted_weights[-1],
    )
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")[:80]
    rows += [(-i - 1, text) for i, (_, text) in enumerate(edge_case_documents()[:9])]
    labels_df = read_corpus_table(spark, sample_data_dir("sf0.001"), "labels")
    scores = dict(
        collect_rows(
            quality.score_quality(documents(spark, rows), labels_df), "doc_id", "score"
        )
    )
    features = np.array([reference_features(text) for _, text in rows])
    assert quality.extract_features(
        pa.array([text for _, text in rows])
    ) == pytest.approx(features)
    strengths = features @ fitted_weights[0]
    actual = np.array([scores[doc_id] for doc_id, _ in rows])
    anchor_idx = np.abs(actual - 0.5).argmin()
    assert actual == pytest.approx(
        1
        / (1 + np.exp(strengths[anchor_idx] - strengths) * (1 / actual[anchor_idx] - 1))
    )


@pytest.mark.parametrize("kind", ["consonants", "anagrams"])
def test_quality_model_distinguishes_words_from_same_length_gibberish(spark, kind):
    def garble_word(match: re.Match) -> str:
        """Return synthetic gibberish of the same length as the matched word, deterministic for each word."""
        rng = random.Random(match[0])
        length = len(match[0])
        letters = (
            rng.sample(match[0], length)
            if kind == "anagrams"
            else rng.choices("bcdfghklmnprst", k=length)
        )
        return "".join(letters)

    texts = [
        text
        for text, lang in sample_rows("documents", "text", "lang")
        if lang == "en" and len(text) > 300
    ]
    rows = [
        (doc_id, text if doc_id % 2 else re.sub("[a-z]+", garble_word, text))
        for doc_id, text in enumerate(texts)
    ]
    scored_df = quality.score_quality(
        documents(spark, rows),
        frame(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(200)]),
    )
    assert (
        collect_rows(
            scored_df.filter("doc_id >= 200"), "avg(int(predicted = doc_id % 2))"
        )[0][0]
        >= 0.95
    )


def test_quality_threshold_is_requested_quantile_of_all_documents(spark, sample_docs):
    labels_df = read_corpus_table(spark, sample_data_dir("sf0.01"), "labels")
    scored_df = quality.score_quality(
        sample_docs, labels_df, reject_share=0.4, sample_size=100
    )
    assert scored_df.select(F.avg("predicted")).first()[0] == pytest.approx(
        0.6, abs=0.01
    )


def test_quality_scoring_handles_edge_case_rows(spark):
    rows = [*edge_case_documents(), (20, random_text(5, 50)), (21, "ho " * 70)]
    labels_df = frame(
        spark,
        LABEL_SCHEMA,
        [(7, 1), (7, 1), (9, 1), (-(2**62), 0), (4, None), (None, 0), (99, 0)],
    )
    scored_df = quality.score_quality(
        with_conflicting_columns(documents(spark, rows)), labels_df
    )
    assert Counter(
        collect_rows(scored_df.filter("score BETWEEN 0 AND 1"), "doc_id")
    ) == Counter(row[:1] for row in rows)
    assert collect_sorted_rows(
        scored_df.filter("doc_id IN (20, 21)"), "doc_id", "predicted"
    ) == [(20, 1), (21, 0)]


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_quality_scoring_without_training_pairs(spark, labels, score):
    labels = frame(spark, LABEL_SCHEMA, labels)
    assert collect_rows(
        quality.score_quality(documents(spark, [(1, "a b")]), labels)
    ) == [(1, score, score)]
    assert quality.score_quality(documents(spark, []), labels).collect() == []
