"""Read the latest rows of a table by scanning date slices from newest to oldest and stopping early."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.joins import union_all

Transform = Callable[[DataFrame], DataFrame]

# Long slices are split at these offsets, in months, before the month in which a search starts.
_MONTHS_BACK = (0, 1, 3, 7, 15, 31)


class Stretch(NamedTuple):
    """A table slice with date keys from ``first_day`` to ``last_day``. No files are listed until ``read`` is called."""

    last_day: int
    read: Callable[[], DataFrame]
    first_day: int = 0

    def then(self, transform: Transform) -> Stretch:
        """Return this slice with ``transform`` applied on read. The transform must process each day independently."""
        return self._replace(read=lambda: transform(self.read()))


def _slice_between(
    first_day: int, last_day: int, sources: Sequence[Stretch]
) -> Stretch:
    date_filter = f"date_key BETWEEN {first_day} AND {last_day}"
    return Stretch(
        last_day,
        lambda: union_all(source.read() for source in sources).filter(date_filter),
        first_day,
    )


def split_into_date_slices(df: DataFrame) -> list[Stretch]:
    """Slice a table with no known partitions into its latest day, the rest of that month and year, and older data.

    Finding the latest day scans the date column. Each slice is a range filter that lets Parquet skip row groups.
    """
    latest_day = df.selectExpr("coalesce(max(date_key), 1)").first()[0]
    boundaries = sorted(
        {
            latest_day,
            latest_day - 1,
            latest_day // 100 * 100,
            latest_day // 10_000 * 10_000,
            0,
        }
    )
    return [
        _slice_between(prev_end + 1, end, [Stretch(latest_day, lambda: df)])
        for prev_end, end in pairwise(boundaries)
    ]


def disjoint_slices_until(slices: Sequence[Stretch], last_day: int) -> list[Stretch]:
    """Return one or more non-overlapping slices covering dates up to and including ``last_day``, oldest first.

    A per-day transform therefore sees all of a day's rows. Each output slice reads only the inputs that overlap it.
    Long slices are split into ranges that double in length, so a search from ``last_day`` need not scan all history.
    """
    month = 12 * (last_day // 10_000) + last_day // 100 % 100 - 1
    disjoint_slices = []
    boundaries = [
        (month - offset) // 12 * 10_000 + (month - offset) % 12 * 100 + 100
        for offset in _MONTHS_BACK
        if offset <= month
    ]
    for prev_end, end in pairwise(
        sorted(
            {
                0,
                *boundaries,
                *(min(date_slice.last_day, last_day) for date_slice in slices),
            }
        )
    ):
        if sources := [
            date_slice
            for date_slice in slices
            if date_slice.first_day <= end <= date_slice.last_day
        ]:
            disjoint_slices.append(_slice_between(prev_end + 1, end, sources))
    return disjoint_slices or [
        Stretch(
            0,
            lambda: min(slices, key=lambda date_slice: date_slice.last_day)
            .read()
            .limit(0),
        )
    ]


def read_latest_days(
    slices: Sequence[Stretch], row_filter: Transform, limit: int
) -> DataFrame:
    """Return the rows passing ``row_filter`` from just enough recent days to reach ``limit``, or all if there are fewer.

    Slices may overlap and are counted one at a time, newest first, reading only their keys. The scan stops once at
    least ``limit`` rows are newer than every unread slice, so older slices are never opened. Only per-day counts
    are collected to the driver, and the result reads only the days that contribute rows.
    """
    daily_counts: Counter[int] = Counter()
    scanned: list[tuple[DataFrame, set[int]]] = []
    for date_slice in sorted(slices, key=lambda date_slice: -date_slice.last_day):
        if (
            scanned
            and sum(
                count
                for day, count in daily_counts.items()
                if day > date_slice.last_day
            )
            >= limit
        ):
            break
        df = date_slice.read()
        slice_counts = dict(row_filter(df).groupBy("date_key").count().collect())
        daily_counts.update(slice_counts)
        scanned.append((df, set(slice_counts)))
    days = sorted(daily_counts, reverse=True)
    required_days = {
        day
        for day, newer_count in zip(
            days, accumulate(map(daily_counts.get, days), initial=0)
        )
        if newer_count < limit
    }
    pruned_dfs = [
        df.filter(F.col("date_key").isin(sorted(slice_days & required_days)))
        for df, slice_days in scanned
        if slice_days & required_days
    ]
    return row_filter(union_all(pruned_dfs or [scanned[0][0].limit(0)]))
