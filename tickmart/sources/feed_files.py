"""Read and write feed files, and read the list of symbols to fetch.

A feed folder contains one entry per feed, such as ``companies.csv``. An entry delivered by an external
system is a single file or a folder of files. Each tickmart export adds a numbered version (``edition-*``)
inside the entry, which supersedes earlier versions for all readers once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.text import split_fields
from tickmart.operators.materialize import observe_metrics
from tickmart.schema import Feed
from tickmart.sources.records import FeedError, read_records, require_files
from tickmart.sources.storage import Folder

# Header names of the columns read from a symbol list.
SYMBOL_HEADER = "Symbol"
MARKET_CAP_HEADER = "Market Cap"

_COMPLETION_MARKER = "_COMPLETE"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ExportResult:
    """The output folder and row count of a CSV export."""

    path: str
    row_count: int


def export_csv(
    rows: DataFrame, path: str, separator: str = ",", allow_empty: bool = True
) -> ExportResult:
    """Write the next version of the feed at ``path``, with a header row in each file.

    If the export fails, or is empty when ``allow_empty`` is false, the previous version remains current.
    """
    folder = Folder(rows.sparkSession, path)
    latest_version = max(
        (int(name.removeprefix("edition-")) for name in folder.find("edition-*")),
        default=0,
    )
    version_dir = f"edition-{latest_version + 1:06d}"
    rows, observation = observe_metrics(rows, row_count="count(*)")
    rows.write.csv(
        f"{folder.path}/{version_dir}",
        sep=separator,
        emptyValue="",
        lineSep="\n",
        **_CSV_OPTIONS,
    )
    row_count = observation.get["row_count"]
    if not row_count and not allow_empty:
        raise FeedError(f"The feed {path} would be empty.")
    folder.write_text(f"{version_dir}/{_COMPLETION_MARKER}", f"{row_count} records\n")
    return ExportResult(f"{folder.path}/{version_dir}", row_count)


def resolve_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete version under ``path``, or ``path`` itself if there is none."""
    markers = Folder(spark, path).find(f"edition-*/{_COMPLETION_MARKER}")
    return (
        f"{path}/{markers[-1].removesuffix(f'/{_COMPLETION_MARKER}')}"
        if markers
        else path
    )


def read_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a tickmart export as string ``columns``, without guaranteeing record order."""
    schema = ", ".join(f"{column} string" for column in columns)
    return spark.read.csv(
        resolve_latest_version_path(spark, path),
        schema,
        multiLine=True,
        lineSep="\n",
        **_CSV_OPTIONS,
    )


def parse_fields(
    records: DataFrame, feed: Feed, escaped_quotes: bool = False
) -> DataFrame:
    """Split ``raw_line`` into one string column per feed field, and add ``field_count``.

    Empty fields become empty strings and missing fields become null; extra fields are only counted.
    Records that were already split at ingestion are returned unchanged.
    """
    if set(feed.fields) <= set(records.columns):
        return records
    field_exprs = [
        f"get(_fields, {index}) AS {field}" for index, field in enumerate(feed.fields)
    ]
    split_df = records.withColumn(
        "_fields", split_fields("raw_line", feed.separator, escaped_quotes)
    )
    return split_df.selectExpr(
        *records.columns, *field_exprs, "size(_fields) AS field_count"
    )


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    feed: Feed,
    escaped_quotes: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read one feed from a feed folder, returning ``line_id``, ``raw_line`` and the parsed fields."""
    path = resolve_latest_version_path(spark, f"{feed_dir}/{feed.file_name}")
    return parse_fields(read_records(spark, path, multiline), feed, escaped_quotes)


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, symbol, market_cap)`` from a CSV symbol list, matching columns by exact header name.

    ``market_cap`` is a string, and is null if the list has no such column.
    """
    path = resolve_latest_version_path(spark, path)
    require_files(spark, path)
    lines = spark.read.csv(path, multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
    if SYMBOL_HEADER not in lines.columns:
        raise FeedError(f"The list at {path} has no {SYMBOL_HEADER} column.")
    market_cap = (
        F.col(MARKET_CAP_HEADER)
        if MARKET_CAP_HEADER in lines.columns
        else F.lit(None).cast("string")
    )
    return lines.select(
        F.monotonically_increasing_id(), SYMBOL_HEADER, market_cap
    ).toDF("line_id", "symbol", "market_cap")
