"""Test reading and writing feed files. The contents are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import gzip
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import frame, collect_rows, collect_sorted_rows
from tickmart.schema import VALUATION_FEED
from tickmart.session import changed_settings
from tickmart.sources.feed_files import (
    export_csv,
    read_export,
    read_feed,
    read_universe,
)
from tickmart.sources.records import FeedError, read_records

RECORDS = [
    "a,b",
    "",
    '"x,\ny",z',
    " ",
    '"one\n\ntwo","three\r\nfour"',
    'mid"dle,qu"ote',
    'é,"say ""hi"""',
    "last",
]
# Pairs of (line ending between records, line ending after the last record).
LINE_ENDS = [("\n", "\n"), ("\r\n", "\r\n"), ("\r\n", ""), ("\r", "\r"), ("\r", "")]


def texts(spark, path, **options):
    return [
        text
        for _, text in collect_sorted_rows(read_records(spark, str(path), **options))
    ]


@pytest.mark.parametrize(("line_end", "final"), LINE_ENDS)
def test_records_are_independent_of_line_endings(spark, tmp_path, line_end, final):
    (tmp_path / "feed.csv").write_bytes(
        (line_end.join(['"a header\nof two lines"', *RECORDS]) + final).encode()
    )
    assert texts(spark, tmp_path / "feed.csv") == RECORDS


def test_record_order_is_preserved_across_splits_and_files(spark, tmp_path):
    parts = {
        2: random.Random(1).choices(RECORDS, k=60),
        9: ["plain"] * 60,
        10: ['"' + "long\n" * 60 + '"', "end"],
    }
    for part_number, records in parts.items():
        (tmp_path / f"part-{part_number}.csv").write_bytes(
            "\n".join(["header", *records, ""]).encode()
        )
    with changed_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 90, "spark.sql.files.openCostInBytes": 1},
    ):
        assert texts(spark, tmp_path) == [
            record for records in parts.values() for record in records
        ]


@pytest.mark.parametrize("multiline", [True, False])
def test_mixed_line_endings_preserve_records_and_line_numbers(
    spark, tmp_path, multiline
):
    rng = random.Random(2)
    expected = []
    line_offset = 0
    record_pattern = r'(?:[^"\r\n]|"[^"]*")*' if multiline else r"[^\r\n]*"
    for part_number in range(24):
        line_ends = ["\r", "\n", "\r\n", *["\r\n"[part_number % 2]] * 20]
        records = rng.choices([*RECORDS, '"cr\r\rcr"', *["plain"] * 9, ""], k=40)
        last_line = ["end", "end\n", "end\r\n", "\r"][part_number // 2 % 4]
        text = "".join(record + rng.choice(line_ends) for record in records) + last_line
        (tmp_path / f"part[{part_number}].csv").write_bytes(text.encode())
        for match in list(
            re.finditer(rf"(?!\Z)({record_pattern})(?:\r\n|\r|\n|\Z)", text)
        )[1:]:
            expected.append(
                (line_offset + len(text[: match.start()].splitlines()) + 1, match[1])
            )
        line_offset += len(text.splitlines())
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 150,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert (
            collect_sorted_rows(read_records(spark, str(tmp_path), multiline))
            == expected
        )


def test_file_with_cr_line_endings_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(b"header\r" + b"a,line\r" * 5000)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 7000}):
        partition_counts_df = (
            read_records(spark, str(tmp_path))
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert collect_rows(
            partition_counts_df, "sum(count)", "max(count) <= 1001"
        ) == [(5000, True)]


def test_invalid_utf8_byte_does_not_consume_line_ending(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        "header\ncafé\ncafé\rcafé\r\nend".encode("latin-1")
    )
    assert texts(spark, tmp_path) == [*["caf\N{REPLACEMENT CHARACTER}"] * 3, "end"]


def test_reads_compressed_files_and_logs_multiline_records(spark, tmp_path, caplog):
    (tmp_path / "feed.csv.gz").write_bytes(
        gzip.compress(b'header\r5" disk\r3" disk\rlast\r')
    )
    assert texts(spark, tmp_path) == ['5" disk\r3" disk', "last"]
    assert "1 records of" in caplog.text


@pytest.mark.parametrize("split_bytes", [100, 2**27])
def test_unclosed_quote_raises_at_any_split_size(spark, tmp_path, split_bytes):
    (tmp_path / "a.csv").write_text('header\n5" disk\n' + "line\n" * 80)
    (tmp_path / "b.csv").write_text('header\n3" disk\n')
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        with pytest.raises(FeedError, match="A quote in a.csv is never closed"):
            read_records(spark, str(tmp_path))
        assert texts(spark, tmp_path, multiline=False) == [
            '5" disk',
            *["line"] * 80,
            '3" disk',
        ]


def test_quoted_field_can_span_any_number_of_lines(spark, tmp_path):
    record = '"' + "x\n" * 150_000 + '"'
    (tmp_path / "a.csv").write_text(f"header\n{record}\nlast\n")
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert texts(spark, tmp_path) == [record, "last"]


def test_missing_and_empty_files_raise(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(FeedError, match="no file"):
            read_records(spark, str(path))
    (tmp_path / "header_only.csv").write_text("header\n")
    assert texts(spark, tmp_path) == []
    (tmp_path / "empty.csv").touch()
    with pytest.raises(FeedError, match="empty.csv"):
        read_records(spark, str(tmp_path))


def test_missing_fields_are_distinguished_from_empty_fields(spark, tmp_path):
    (tmp_path / VALUATION_FEED.file_name).write_text(
        'header\nA,B\t\n"C\tD"' + "\t1" * 13
    )
    lines_df = read_feed(spark, str(tmp_path), VALUATION_FEED)
    columns = ["line_id", "ticker", "valuation_date", "pe_ratio", "field_count"]
    assert collect_sorted_rows(lines_df, *columns) == [
        (2, "A,B", "", None, 2),
        (3, "C\tD", "1", "1", 14),
    ]


def test_export_uses_minimal_quoting(spark, tmp_path):
    expected_fields = {
        "a,b": '"a,b"',
        'a"b': '"a""b"',
        "a\nb": '"a\nb"',
        "a\rb": '"a\rb"',
    }
    expected_fields |= {value: value for value in (" padded ", "", "\\")}
    df = frame(
        spark, "Ticker string, Text string", [("T", value) for value in expected_fields]
    ).coalesce(1)
    export = export_csv(df, str(tmp_path / "feed.csv"))
    (file,) = Path(urlparse(export.path).path).glob("part-*")
    assert file.read_bytes().decode() == "Ticker,Text\n" + "".join(
        f"T,{field}\n" for field in expected_fields.values()
    )
    assert export.row_count == len(expected_fields)


def test_export_overwrites_previous_export_only_on_success(spark, tmp_path):
    path = str(tmp_path / "feed.csv")
    export_csv(spark.range(3), path)
    export_csv(spark.range(7, 8), path)
    with pytest.raises(FeedError, match="would be empty"):
        export_csv(spark.range(0), path, allow_empty=False)
    assert collect_rows(read_export(spark, path, ["id"])) == [("7",)]
    export_csv(spark.range(9, 10), path)
    assert collect_rows(read_export(spark, path, ["id"])) == [("9",)]


def test_read_universe_matches_header_names_exactly(spark, tmp_path):
    def write_and_read(file_name, content):
        (tmp_path / file_name).write_bytes(content.encode())
        return collect_rows(
            read_universe(spark, str(tmp_path / file_name)), "symbol", "market_cap"
        )

    assert write_and_read(
        "both.csv", 'Market Cap,Name,Symbol\r\n5e9,"A,\nInc.", aa\r\n'
    ) == [(" aa", "5e9")]
    assert write_and_read("no_cap.csv", "Symbol,market cap\nAA,5\n") == [("AA", None)]
    with pytest.raises(FeedError, match="no Symbol column"):
        write_and_read("no_symbol.csv", "symbol,Market Cap\nAA,5\n")
