"""Corpus table readers and settings shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators.sizing import repartition_small_input

# Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
_TEXT_COLUMNS = {"text", "lang", "source", "url"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, casting its text columns to string in case a file contains only untyped nulls."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.withColumns(
        {
            column: F.col(column).cast("string")
            for column in _TEXT_COLUMNS & set(df.columns)
        }
    )


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any additional ``columns`` from the documents table."""
    return repartition_small_input(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text", *columns)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def is_held_out(folds: int = 4) -> Column:
    """Return whether a document is in the fold held out from training, out of ``folds``; false for a null id."""
    return F.expr(f"crc32(binary(string(doc_id))) % {folds} <=> 2")
