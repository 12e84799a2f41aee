"""Queries that run each operator on a full dataset, replacing long outputs with digests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import (
    bpe,
    corpus,
    host_rules,
    infilling,
    jaccard,
    language,
    likelihood,
    mixing,
    quality,
    substrings,
    token_files,
)
from tickmart.llm.corpus import (
    is_held_out,
    read_corpus_table,
    read_documents,
    tokenizer_path,
)
from tickmart.llm.lattice import read_piece_model
from tickmart.llm.text import word_count, words
from tickmart.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tickmart.operators.materialize import scratch_folder, materialize_to_parquet

URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]
END_ID = 1
QUALITY_PASS_SCORE = 0.7
LIKELIHOOD_FOLDS = 7


def host_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return quality metrics and rule results for each document, using its source as the host."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return host_rules.apply_host_rules(read_documents(spark, sf_dir, "source")).select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_failure_rate",
        "host_kept",
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.similarity_components(read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix the same size as the corpus."""
    doc_sizes = materialize_to_parquet(
        read_documents(spark, sf_dir, "source").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mix = mixing.allocate_tokens(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, corpus.SOURCE_WEIGHTS),
        F.col("size"),
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_path(corpus.BYTE_TOKENIZER))
    encoded = bpe.encode_documents(
        read_documents(spark, sf_dir), vocabulary, packed=True
    )
    return bpe.decode_documents(encoded, vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def packed_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards in scratch space, and read back each document's offset and checksum."""
    folder = scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, folder, tokenizer_path(corpus.WORD_TOKENIZER), END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, folder, packed=True)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    ).drop("url")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(read_documents(spark, sf_dir))
    digest = F.sha2(F.concat_ws(" ", words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    scored = quality.score_quality(
        read_documents(spark, sf_dir), train_labels, pass_score=QUALITY_PASS_SCORE
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, sf_dir, "lang")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_languages(docs.drop("lang"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def infilled_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    return infilling.fill_in_middle(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )


def lattice_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under subword lattice and word count models fit on the train split."""
    docs = read_documents(spark, sf_dir)
    held_out = is_held_out(LIKELIHOOD_FOLDS)
    vocabulary = read_piece_model(tokenizer_path(corpus.PIECE_VOCABULARY))
    model = likelihood.fit_lattice_model(docs.filter(~held_out), vocabulary)
    return likelihood.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "vocabulary_score",
        "surprise",
    )
