"""Convert raw documents to token IDs in five stages, each consuming the full output of the previous one.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns and update ``n_chars``
when a text is shortened. Each accepts empty input, nulls in any column, duplicate rows and extra columns;
see the operators' docstrings for how these are handled.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import bpe, corpus, jaccard, language, mixing, substrings
from tickmart.llm.text import null_to_empty, unpack_row
from tickmart.operators.materialize import materialize_to_parquet, working_tables
from tickmart.operators.sizing import repartition_small_input
from tickmart.session import build_session


def _pack_passthrough_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns``; pack the rest into ``row`` so result columns can't overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *columns,
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def _restore_passthrough_columns(packed_df: DataFrame) -> DataFrame:
    return unpack_row(
        packed_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose predicted language has a probability below 0.5.

    The model is trained on the input's ``lang`` column. If there are no labels to train on, all documents are kept.
    """
    docs = repartition_small_input(docs, "doc_id")
    model = language.fit_language_model(docs.filter(~corpus.is_held_out()))
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that have all their words removed."""
    deduplicated_df = substrings.remove_repeated_passages(
        _pack_passthrough_columns(docs)
    )
    return _restore_passthrough_columns(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so that each source reaches its target share of words.

    An upsampled document yields several rows with the same ID, which are identical unless the last is truncated.
    Only the input columns are returned; ``mixing.mix_documents`` also numbers the copies by ``epoch``.
    """
    weights = mixing.assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS)
    return _restore_passthrough_columns(
        mixing.mix_documents(_pack_passthrough_columns(docs, "source"), weights)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and token IDs, and whether the IDs decode to its text.

    Null and empty texts both produce no tokens. All other columns, including ``text``, are dropped.
    """
    vocabulary = bpe.read_vocabulary(corpus.tokenizer_path(corpus.BYTE_TOKENIZER))
    texts_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(texts_df, vocabulary), vocabulary
    )
    return decoded_df.selectExpr(
        "* EXCEPT (text, text_hash)", "xxhash64(text) = text_hash AS decodes_to_text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output to Parquet.

    Intermediate tables are cleaned up; only the final table persists after the run.
    """
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)
