"""A small synthetic test dataset with far more data quality issues than real data.

Values are drawn from short lists so that ties, duplicates, nulls and boundary cases are common.
"""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tickmart import schema

HOT = "HOT"
TICKERS = [
    HOT,
    "aa",
    "AA",
    "AA.B",
    "É",
    "#X",
    " PAD",
    "A,B",
    "NULL",
    "😀",
    "ﬁ",
    *[f"T{number}" for number in range(55)],
]
UNKNOWN_TICKERS = ["", "NEW1", "NEW2", "hot", "HOT ", "ELEVENCHARS"]
SECTORS = ["Computing"] * 8 + [
    "computing",
    "",
    None,
    "Ores, Timber",
    ' "Odd" ',
    "Two\nLines",
]
NAMES = [
    None,
    "",
    " ",
    "O'Neil  ",
    "ÄRGER AG",
    " ärger ag",
    "😀" * 24,
    *[f"Firm {number}" for number in range(120)],
]
TEXTS = [
    "Unknown",
    "",
    " padded ",
    "Ann",
    "Bo",
    "a, b",
    "line\nbreak",
    "cr\r\nlf",
    'say "hi"',
    "é" * 20,
    "x" * 51,
]
BAD_NUMBERS = [
    "",
    " ",
    " NULL ",
    "\t5",
    *"NULL null nan inf 1,5 1e2 +5 .5 5. -0.0 5x 1e".split(),
]
HUGE_NUMBERS = [
    "9999999999.995",
    "9999999999.994",
    "99.9999995",
    "1e30",
    "9" * 20,
    "1e999",
    "0.005",
    "-0.005",
    "١٢",
]
BAD_DATES = [
    "",
    "2026-02-30",
    "2019-12-31",
    "2027-01-01",
    "05/04/2026",
    "20260504",
    "2026-05",
    "\t2026-05-04",
]
LOOSE_DATES = [
    "2026-5-4",
    " 2026-05-04",
    "2026-05-04T10:00",
    "2026-005-04",
    "2026-05-041",
    "2020-02-29",
    "2026-05-04x",
]
BAD_BODIES = [
    None,
    "",
    "{}",
    "<html>",
    '{"Note": "slow down"}',
    '{"Name": "cut',
    '[{"Name": "x"}]',
    '{"Name": "x"} y',
]
LAST_DATE = date(2026, 5, 15)


def write_dataset(
    output_dir: Path, rows_by_table: dict[schema.Table, list[dict]]
) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)
