"""Synthetic documents and shared helpers for the corpus tests."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, sample_data_dir

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "marks",
    "spans",
    "kept",
    "size",
    "key",
    "origin",
    "host",
    "path",
    "digest",
    "node",
    "count",
    "ids",
    "n_tokens",
    "n_words",
    "features",
    "score",
    "taken",
    "epoch",
    "fingerprint",
    "_salt",
    "odd.name",
    "n",
    "form",
    "document",
    "number",
    "rare",
)

Documents = list[tuple[int | None, str | None]]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, length: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def edge_case_documents() -> Documents:
    """Return rows covering null, blank, short, non-ASCII and very long texts, null and duplicate IDs, and duplicate rows."""
    passage = random_text(1, 40)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, " one\n"),
        (6, "Ärger\u00a0über 東京 🙂 İ\u2028x \x00 \x1c"),
        (7, passage),
        (7, passage),
        (8, passage.replace(" ", "\n\t") + " tail"),
        (9, random_text(2, 30)),
        (9, random_text(3, 30)),
        (None, passage),
        (None, None),
        (-(2**62), "ha " * 500),
        (2**62, random_text(4, 60_000) + " " + passage),
        (10, "x" * 100_000),
        (11, "x" * 99_999 + "y"),
    ]


def documents(spark: SparkSession, rows: Documents) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_data_dir(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
