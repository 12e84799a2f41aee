"""Read delimited files as numbered records.

The load jobs need three things that Spark's CSV source does not preserve: record order, the raw text of
each record, and blank or short records. That source also cannot split a file whose quoted fields may
contain line breaks. Files are therefore read as text, and running totals over per-split statistics
assign each line its number and determine whether it is inside a quoted field.

A line ends in LF, CRLF or a bare CR; inside quotes, the line ending is data. Spark can split on all three but does not
report which one it found. Each file is therefore split on the dominant separator in its first bytes, and the resulting
chunks are split on the other. The choice affects only how well the read is parallelized.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.operators.joins import union_all
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.sizing import broadcast_if_few_rows
from tickmart.sources.storage import Folder

log = logging.getLogger(__name__)

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Zero-pad the numbers in a file name so that ``part-9`` sorts before ``part-10``.
_NATURAL_SORT_KEY = rf"regexp_replace(regexp_replace(file, r'\d+', '{'0' * 20}$0'), r'0*(\d{{20}})', '$1')"
_SAMPLED_BYTES, _FILES_AT_ONCE = 2**13, 16
# Split a chunk into lines, keeping line endings. In a file split on CR, the LF of a CRLF starts the next line.
_SPLIT_LINES_SQL = {
    "\n": r"""if(instr(value, '\r') BETWEEN 1 AND length(value) - 1,
        split(value || '\n', r'(?<=\r)(?!\n)'), array(value || '\n'))""",
    "\r": r"if(contains(value, '\n'), split(value || '\r', r'(?s)(?<=.\n)'), array(value || '\r'))",
}


class FeedError(Exception):
    """Raised when an entire feed is missing, empty or unreadable."""


class _LineFormat(NamedTuple):
    """A file's line separator, and the number of spurious trailing blank lines that splitting on it produces."""

    separator: str = "\n"
    surplus: int = 0


def require_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files at ``path``, a file or folder. Raise ``FeedError`` if there are none or any is empty."""
    folder = Folder(spark, path)
    sizes = folder.data_files() if folder.exists() else {}
    if not sizes:
        raise FeedError(f"There is no file at {path}.")
    if empty_files := sorted(file for file, size in sizes.items() if size == 0):
        raise FeedError(f"The file {basename(empty_files[0])} at {path} is empty.")
    return sorted(sizes)


def _detect_line_format(spark: SparkSession, file: str) -> _LineFormat:
    head, last_byte = Folder(spark, file).plain_ends(_SAMPLED_BYTES)
    if head.count(b"\r") > 2 * head.count(b"\n") and not head.removeprefix(
        b"\xef\xbb\xbf"
    ).startswith(b"\n"):
        return _LineFormat("\r", int(last_byte == b"\n"))
    return _LineFormat()


def _group_by_line_format(
    spark: SparkSession, paths: Sequence[str]
) -> dict[_LineFormat, list[str]]:
    files = [file for path in paths for file in require_files(spark, path)]
    grouped = defaultdict(list)
    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        for file, line_format in zip(
            files, pool.map(lambda file: _detect_line_format(spark, file), files)
        ):
            grouped[line_format].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file))
    return dict.fromkeys(grouped, list(paths)) if len(grouped) == 1 else grouped


def _read_lines(
    spark: SparkSession, paths: list[str], line_format: _LineFormat, multiline: bool
) -> DataFrame:
    quote_parity_sql = (
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2"""
        if multiline
        else "0"
    )
    chunks = spark.read.text(paths, lineSep=line_format.separator).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS start",
        f"{line_format.surplus} AS surplus",
        # A byte from another encoding could otherwise be read as a UTF-8 lead byte and consume a line ending.
        "make_valid_utf8(value) AS value",
    )
    lines = chunks.selectExpr(
        "* EXCEPT (value)",
        f"explode({_SPLIT_LINES_SQL[line_format.separator]}) AS line",
    )
    return lines.selectExpr(
        "*", "monotonically_increasing_id() AS place", f"{quote_parity_sql} AS unpaired"
    )


def _summarize_splits(lines: DataFrame, label_pattern: str) -> DataFrame:
    """Compute each split's offsets: preceding lines within its label, and preceding unpaired quotes within its file."""
    line_offset_sql = f"sum(lines) OVER (PARTITION BY label ORDER BY {_NATURAL_SORT_KEY}, path, start) - lines"
    return (
        lines.groupBy("path", "file", "start", "surplus")
        .agg(
            F.expr("min(place) AS first_place"),
            F.expr("count(*) AS lines"),
            F.expr("sum(unpaired) AS quotes"),
        )
        .withColumn("label", F.regexp_extract("path", label_pattern, 1))
        .withColumn(
            "lines",
            F.expr(
                "lines - if(start = max(start) OVER (PARTITION BY path), surplus, 0)"
            ),
        )
        .withColumn("first_id", F.expr(f"{line_offset_sql} + 1"))
        .withColumn(
            "quotes_before",
            F.expr("sum(quotes) OVER (PARTITION BY path ORDER BY start) - quotes"),
        )
        .selectExpr(
            "path",
            "start",
            "label",
            "quotes AS own_quotes",
            "quotes_before",
            "first_id - first_place AS shift",
            "first_place + lines AS end_place",
            "min(first_id) OVER (PARTITION BY path) AS header_id",
            "quotes = 0 AND quotes_before % 2 = 0 AS is_plain",
            "if(sum(quotes) OVER (PARTITION BY path) % 2 = 1, file, NULL) AS ends_quoted",
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from an unpaired opening quote through its closing quote into a single record."""
    running_window = (
        "PARTITION BY label, header_id, start ORDER BY line_id ROWS UNBOUNDED PRECEDING"
    )
    return (
        lines.selectExpr(
            "*",
            f"quotes_before + sum(unpaired) OVER ({running_window}) - unpaired AS quotes",
        )
        .groupBy(
            "label",
            "header_id",
            F.expr("if(unpaired = 0 AND quotes % 2 = 0, -line_id, quotes div 2)"),
        )
        .agg(
            F.expr("min(line_id) AS line_id"),
            F.expr(
                "array_join(sort_array(collect_list(struct(line_id, line))).line, '') AS line"
            ),
        )
    )


def read_labelled_records(
    spark: SparkSession,
    paths: Sequence[str],
    label_pattern: str,
    multiline: bool = True,
) -> DataFrame:
    """Read multiple files or folders in one pass, like ``read_records``, returning ``(label, line_id, raw_line)``.

    ``label`` is extracted from the file path by the first group of ``label_pattern``. Lines are numbered per label.
    """
    # Pin this setting: by default, splits depend on the number of available cores, which may change between scans.
    spark.conf.set(
        _MIN_PARTITIONS_KEY,
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism,
    )
    lines = union_all(
        _read_lines(spark, files, fmt, multiline)
        for fmt, files in _group_by_line_format(spark, paths).items()
    )
    splits, metrics = materialize_measured(
        _summarize_splits(lines, label_pattern),
        splits="count(*)",
        plain="count_if(is_plain)",
        joined="sum(own_quotes) div 2",
        damaged="min(if(label = '', ends_quoted, label || '/' || ends_quoted))",
    )
    if not metrics["splits"]:
        raise FeedError(f"The files at {paths[0]} hold no line.")
    if metrics["damaged"]:
        raise FeedError(
            f"A quote in {metrics['damaged']} is never closed; repair it or read one record per line."
        )
    if metrics["joined"]:
        hint = "if those quotes are strays, read one record per line"
        log.warning(
            "%d records of %s hold a quoted line end; %s",
            metrics["joined"],
            basename(paths[0]),
            hint,
        )
    lines_with_offsets = lines.join(
        broadcast_if_few_rows(splits, metrics["splits"]), ["path", "start"]
    )
    numbered = lines_with_offsets.filter("place < end_place").selectExpr(
        "*", "place + shift AS line_id"
    )
    dfs = [numbered.filter("is_plain")] if metrics["plain"] else []
    if metrics["plain"] < metrics["splits"]:
        dfs.append(_merge_multiline_records(numbered.filter("NOT is_plain")))
    records = union_all(dfs).filter("line_id != header_id")
    return records.selectExpr("label", "line_id", r"btrim(line, '\r\n') AS raw_line")


def read_records(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Return ``(line_id, raw_line)`` for every record in a file or folder, skipping each file's header.

    ``line_id`` is the line number on which the record starts, counted across files in name order.
    Records may end in any mix of LF, CRLF and CR. An unclosed quote raises ``FeedError``, regardless of file size.
    With ``multiline=False`` every line is a record, so an unmatched quote corrupts only its own line.

    The files are scanned twice and both scans must use the same splits. If ``spark.sql.files.minPartitionNum``
    is unset, it is therefore pinned to its current default for the rest of the session.
    """
    return read_labelled_records(spark, [path], "()", multiline).drop("label")
