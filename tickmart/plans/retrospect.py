"""Point-in-time views for running any standard report as of an earlier date.

Filtering the facts by date is not enough. A report would still show today's names and sectors, omit companies that
have since been removed, and drop every fact whose version is no longer current. Instead, the versions valid on the
as-of date are marked as current, and all facts for their tickers are remapped to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import date_key_from_date
from tickmart.operators.recency import Stretch, disjoint_slices_until, read_latest_days
from tickmart.plans.facts import follow_versions
from tickmart.plans.star import apply_optional_filter
from tickmart.schema import FactTable


class Retrospect(NamedTuple):
    """A view of the facts up to the date key ``last_day``, remapped to the versions marked current in ``companies``.

    Facts are filtered by event date rather than load time: a statement is visible from the end of its quarter.
    """

    companies: DataFrame
    last_day: int

    @classmethod
    def of(cls, companies: DataFrame, as_of_date: date | None) -> Retrospect:
        """Create the view at the end of ``as_of_date``, or of all facts under today's versions if it is ``None``.

        A ticker with no valid version on that date is excluded from reports on current companies. If it has several,
        its facts are remapped to the lowest key.
        """
        if as_of_date is not None:
            is_valid = f"effective_date <= DATE '{as_of_date}' AND (expiry_date <= DATE '{as_of_date}') IS NOT TRUE"
            companies = companies.withColumn("is_current", F.expr(is_valid))
        return cls(companies, date_key_from_date(as_of_date or date.max))

    def only(self, ticker: str | None) -> Retrospect:
        """Restrict the view to ``ticker``, if given, to avoid remapping other tickers' facts."""
        return self._replace(
            companies=apply_optional_filter(self.companies, "ticker", ticker)
        )

    def history(self, facts: DataFrame, table: FactTable) -> DataFrame:
        """Return all facts up to the as-of date, deduplicated by ticker and day."""
        return follow_versions(
            facts.filter(f"date_key <= {self.last_day}"), self.companies, table
        )

    def stretches(self, segments: Sequence[Stretch], table: FactTable) -> list[Stretch]:
        """Return ``history`` as date slices for a newest-first scan. Slices after the as-of date are never read."""
        return [
            segment.then(partial(self.history, table=table))
            for segment in disjoint_slices_until(segments, self.last_day)
        ]

    def newest(self, segments: Sequence[Stretch], table: FactTable) -> DataFrame:
        """Return the facts of the latest date with data, e.g. Friday for a Sunday view. Older slices are never read."""
        return self.history(
            read_latest_days(
                disjoint_slices_until(segments, self.last_day), lambda df: df, 1
            ),
            table,
        )
