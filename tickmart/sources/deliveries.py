"""Read feeds and company changes by delivery date, from landing tables or date-named folders."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.dates import utc_date
from tickmart.functions.numbers import NULL_TEXT, parse_feed_number
from tickmart.operators.joins import union_all
from tickmart.schema import (
    CHANGE_FEED,
    COMPANY_FEED,
    DELIVERY_DATE_COLUMN,
    FACT_FEEDS,
    Feed,
)
from tickmart.sources.feed_files import resolve_latest_version_path, parse_fields
from tickmart.sources.records import FeedError, read_labelled_records
from tickmart.sources.storage import Folder

# The feeds that a daily delivery can contain, in load order.
DELIVERED_FEEDS = (COMPANY_FEED, CHANGE_FEED, *FACT_FEEDS)
_DATE_FOLDER_PATTERN = r"\d{4}-\d\d-\d\d"


class Deliveries(NamedTuple):
    """The delivery dates (``days``) in ascending order, and a function to ``read`` a feed for a range of them.

    ``read`` returns the rows of the feed's landing table, with the delivery date in ``delivered_on``.
    """

    days: list[date]
    read: Callable[[Feed, Sequence[date]], DataFrame]


def read_landed_deliveries(landing_dfs: Mapping[Feed, DataFrame]) -> Deliveries:
    """Split the landing tables of ``DELIVERED_FEEDS`` into deliveries by the UTC date of ``received_at``."""
    delivery_date_col = utc_date("received_at").alias(DELIVERY_DATE_COLUMN)

    def read(feed: Feed, days: Sequence[date]) -> DataFrame:
        start, end = (
            f"TIMESTAMP '{boundary_date} 00:00:00Z'"
            for boundary_date in (days[0], days[-1] + timedelta(1))
        )
        return (
            landing_dfs[feed]
            .filter(f"received_at >= {start} AND received_at < {end}")
            .select("*", delivery_date_col)
        )

    date_rows = (
        union_all(df.select(delivery_date_col) for df in landing_dfs.values())
        .dropna()
        .distinct()
        .collect()
    )
    return Deliveries(sorted(day for (day,) in date_rows), read)


def _parse_change_requests(records: DataFrame) -> DataFrame:
    """Parse change requests. ``NULL`` text becomes null; missing fields or an unparseable id give a null id."""
    return records.withColumns(
        {
            "change_id": F.when(
                F.col("field_count") >= len(CHANGE_FEED.fields),
                parse_feed_number("change_id", "bigint"),
            ),
            "new_value": F.nullif("new_value", F.lit(NULL_TEXT)),
            "changed_on": F.expr(
                r"try_cast(regexp_substr(changed_on, r'^ *\d{4}-\d\d?-\d\d?(?!\d)') AS date)"
            ),
        }
    )


def _list_delivery_dates(folder: Folder, feed: Feed) -> set[date]:
    folder_names = [
        entry.partition("/")[0] for entry in folder.find(f"*/{feed.file_name}")
    ]
    try:
        return {
            date.fromisoformat(name)
            for name in folder_names
            if re.fullmatch(_DATE_FOLDER_PATTERN, name)
        }
    except ValueError as error:
        raise FeedError(
            f"A folder at {folder.path} is named after no real day: {error}."
        ) from None


def read_file_deliveries(
    spark: SparkSession, root: str, escaped_quotes: bool = False, multiline: bool = True
) -> Deliveries:
    """The feed folders under ``root`` that are named after their day, such as ``2026-05-18/stock_data.csv``.

    A day may lack any feed, but none of its files may be empty. Lines are numbered per day and feed. All days of a
    feed that are asked for are read in one pass, and the files of other days are never opened.
    """
    folder = Folder(spark, root)
    days_by_feed = {
        feed: _list_delivery_dates(folder, feed) for feed in DELIVERED_FEEDS
    }
    if not any(days_by_feed.values()):
        raise FeedError(
            f"There is no folder at {root} that is named after a day and holds a feed."
        )

    def read(feed: Feed, days: Sequence[date]) -> DataFrame:
        paths = [
            resolve_latest_version_path(spark, f"{folder.path}/{day}/{feed.file_name}")
            for day in days
            if day in days_by_feed[feed]
        ]
        if paths:
            records = read_labelled_records(
                spark,
                paths,
                f".*/({_DATE_FOLDER_PATTERN})/{re.escape(feed.file_name)}",
                multiline,
            )
        else:
            records = spark.range(0).selectExpr(
                "string(NULL) AS label", "id AS line_id", "string(id) AS raw_line"
            )
        dated_records = records.selectExpr(
            f"try_cast(label AS date) AS {DELIVERY_DATE_COLUMN}", "line_id", "raw_line"
        )
        lines = parse_fields(dated_records, feed, escaped_quotes)
        return _parse_change_requests(lines) if feed is CHANGE_FEED else lines

    return Deliveries(sorted(set().union(*days_by_feed.values())), read)
