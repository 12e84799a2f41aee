"""Column expressions for processing documents."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(col_name: str) -> Column:
    """Lowercase only A-Z in a short string. Most words have no uppercase letters, so checking first is faster."""
    lowered = F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.col(col_name).rlike("[A-Z]"), lowered).otherwise(F.col(col_name))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("long")


def leading_words(text: Column | str, count: Column) -> Column:
    """Truncate text to its first ``count`` words, preserving whitespace."""
    return F.array_join(
        F.slice(F.split(text, _WORD_END_PATTERN), 1, count.cast("int")), ""
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key() -> Column:
    """Return a non-null key that rows share only if they have the same ``doc_id`` and ``text``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    ).alias("row_key")


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct created by ``pack_row``, adding ``columns`` or replacing those of the same name."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
