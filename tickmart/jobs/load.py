"""Insert-only loads into the star schema.

A load inserts the first valid line for each new key and never updates existing rows, so it is
idempotent. Invalid lines are written to the ``rejected_lines`` table with a rejection reason.
Within one load, ``line_id`` must be unique and define the line order. Any derived tables in the
warehouse are refreshed in the same transaction.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickmart.jobs.derived import follow_facts
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.ordering import split_id_ranges, number_rows
from tickmart.operators.selection import first_per_key
from tickmart.plans.calendar import calendar_days, with_holidays
from tickmart.plans.facts import select_new_facts
from tickmart.plans.star import get_current_keys, with_current_key
from tickmart.plans.validation import (
    STATUS_SHORT,
    validate_company_lines,
    validate_fact_lines,
)
from tickmart.schema import (
    COMPANY_FEED,
    DIM_COMPANY,
    DIM_DATE,
    DIM_EXCHANGE,
    DIM_SECTOR,
    FACT_DAILY_STOCK,
    REJECTED_LINES,
    STAR_SCHEMA,
    Feed,
    Table,
)
from tickmart.session import run_concurrently
from tickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEED_DATE = date(2025, 1, 1)
_REJECT_COLUMNS = ["line_id", "status", "raw_line"]

# Target dimension and field-to-column mapping for each type of seed row. The natural key, "code", comes first.
SEED_TARGETS = {
    "sector": (DIM_SECTOR, {"code": "sector_name", "title": "sector_description"}),
    "exchange": (
        DIM_EXCHANGE,
        {
            "code": "exchange_code",
            "title": "exchange_name",
            "country": "country",
            "time_zone": "time_zone",
        },
    ),
    "company": (
        DIM_COMPANY,
        {"code": "ticker", "title": "company_name", "country": "headquarters"},
    ),
}


@dataclass(frozen=True)
class LoadResult:
    """Line counts for a feed load. ``skipped`` lines have too few fields, are duplicates or were already loaded."""

    table: Table
    loaded: int
    errors: int = 0
    skipped: int = 0


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed's lines, parsed and validated once for reuse by downstream steps."""

    feed: Feed
    lines: DataFrame
    line_count: int
    rejected_count: int
    error_count: int
    first_line_id: int
    dates: list[int]

    @classmethod
    def of(cls, feed: Feed, lines: DataFrame, warehouse: Warehouse) -> ValidatedFeed:
        """Validate the lines while concurrently prefetching the target table's last surrogate key."""
        if feed is COMPANY_FEED:
            validated_df = validate_company_lines(lines)
            dates_expr = "array()"
        else:
            validated_df = validate_fact_lines(
                lines, feed, warehouse.read(DIM_COMPANY), warehouse.years
            )
            dates_expr = "collect_set(if(status IS NULL, date_key, NULL))"
        run_validation = partial(
            materialize_measured,
            validated_df,
            line_count="count(*)",
            rejected_count="count(status)",
            error_count=f"count(if(status != '{STATUS_SHORT}', 1, NULL))",
            first_line_id="coalesce(min(line_id), 0)",
            dates=dates_expr,
        )
        (validated_df, metrics), _ = run_concurrently(
            warehouse.spark, run_validation, partial(warehouse.last_key, feed.target)
        )
        return cls(feed, validated_df, **metrics)

    @property
    def valid(self) -> DataFrame:
        return self.lines.filter("status IS NULL").drop("status", "raw_line")

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter("status IS NOT NULL").selectExpr(
            f"'{self.feed.name}' AS feed", *_REJECT_COLUMNS
        )

    def new_key(self, warehouse: Warehouse) -> str:
        """Return a SQL expression for a new surrogate key. Keys are offset from ``line_id``, which avoids a sort."""
        return f"line_id - ({self.first_line_id}L) + ({warehouse.last_key(self.feed.target) + 1}L)"

    def keep_rejects(self, warehouse: Warehouse) -> None:
        """Append the rejected lines, excluding those already written by an earlier run of the same feed."""
        if not self.rejected_count:
            return
        existing_df = warehouse.read(REJECTED_LINES).filter(
            f"feed = '{self.feed.name}' AND line_id >= {self.first_line_id}"
        )
        new_df = self.rejected.join(existing_df, _REJECT_COLUMNS, "left_anti")
        warehouse.append(
            REJECTED_LINES,
            new_df.selectExpr(
                "*", f"{warehouse.last_key(REJECTED_LINES) + 1} AS delivery"
            ),
        )

    def report(self, loaded_count: int) -> LoadResult:
        result = LoadResult(
            self.feed.target,
            loaded_count,
            self.error_count,
            self.line_count - loaded_count - self.error_count,
        )
        log.info(
            "%s: %d loaded, %d errors, %d skipped",
            self.feed.name,
            loaded_count,
            result.errors,
            result.skipped,
        )
        return result


def _append_with_surrogate_keys(
    warehouse: Warehouse, table: Table, df: DataFrame, *order_by: str
) -> int:
    """Append rows with consecutive new surrogate keys, assigned in ``order_by`` order."""
    return warehouse.append(
        table, number_rows(df, order_by, table.key, start=warehouse.last_key(table) + 1)
    )


def _as_current_version(df: DataFrame, effective_date: date) -> DataFrame:
    return df.selectExpr(
        "*",
        f"DATE '{effective_date.isoformat()}' AS effective_date",
        "true AS is_current",
    )


def create_warehouse(
    warehouse: Warehouse,
    seed_df: DataFrame | None = None,
    effective_date: date = SEED_DATE,
) -> None:
    """Create any missing tables and seed the sectors, exchanges and companies that do not exist yet."""

    def seed_dimension(dimension_name: str) -> None:
        table, column_mapping = SEED_TARGETS[dimension_name]
        entries_df = seed_df.filter(
            f"dimension_name = '{dimension_name}' AND code != ''"
        ).selectExpr(
            "entry_id",
            *[f"{field} AS {column}" for field, column in column_mapping.items()],
        )
        natural_key = [column_mapping["code"]]
        missing_df = first_per_key(entries_df, natural_key, "entry_id").join(
            warehouse.read(table), natural_key, "left_anti"
        )
        _append_with_surrogate_keys(
            warehouse,
            table,
            _as_current_version(missing_df, effective_date),
            "entry_id",
        )

    with warehouse.transaction():
        warehouse.create(*STAR_SCHEMA)
        if seed_df is not None:
            run_concurrently(
                warehouse.spark,
                *[
                    partial(seed_dimension, dimension_name)
                    for dimension_name in SEED_TARGETS
                ],
            )


def load_calendar(warehouse: Warehouse, years: range | None = None) -> LoadResult:
    """Insert the missing dates of ``years`` into the date dimension. Defaults to the warehouse's year range."""
    calendar_df = calendar_days(warehouse.spark, years or warehouse.years)
    missing_df = calendar_df.join(warehouse.read(DIM_DATE), "date_key", "left_anti")
    if warehouse.folders(DIM_DATE) and missing_df.isEmpty():
        return LoadResult(DIM_DATE, 0)
    return LoadResult(
        DIM_DATE,
        warehouse.append(
            DIM_DATE, with_holidays(missing_df, warehouse.read(FACT_DAILY_STOCK))
        ),
    )


def load_companies(
    warehouse: Warehouse, lines: DataFrame, load_date: date | None = None
) -> LoadResult:
    """Insert companies whose ticker has no current version, effective on ``load_date`` (default: today)."""
    validated = ValidatedFeed.of(COMPANY_FEED, lines, warehouse)
    current_keys_df = get_current_keys(warehouse.read(DIM_COMPANY))
    new_df = first_per_key(validated.valid, ["ticker"], "line_id").join(
        current_keys_df, "ticker", "left_anti"
    )
    with warehouse.transaction():
        loaded_count, _ = run_concurrently(
            warehouse.spark,
            lambda: _append_with_surrogate_keys(
                warehouse,
                DIM_COMPANY,
                _as_current_version(new_df, load_date or date.today()),
                "line_id",
            ),
            lambda: validated.keep_rejects(warehouse),
        )
    return validated.report(loaded_count)


def load_facts(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, across_versions: bool = False
) -> LoadResult:
    """Load a price, financial or valuation feed, reading existing facts only for the dates in the feed.

    Lines are deduplicated against the facts of the ticker's current version, so a feed resent after a
    company change is loaded again. With ``across_versions``, all versions of the ticker are checked.
    """
    validated = ValidatedFeed.of(feed, lines, warehouse)
    table = feed.target
    existing_df = warehouse.read_days(table, validated.dates)
    if across_versions:
        existing_df = with_current_key(existing_df, warehouse.read(DIM_COMPANY))
        existing_df = existing_df.selectExpr("date_key", "current_key AS company_key")

    def append_new_facts() -> int:
        new_df = select_new_facts(validated.valid, existing_df)
        return warehouse.append(
            table,
            new_df.selectExpr("*", f"{validated.new_key(warehouse)} AS {table.key}"),
        )

    with warehouse.transaction():
        loaded_count, _ = run_concurrently(
            warehouse.spark, append_new_facts, lambda: validated.keep_rejects(warehouse)
        )
        follow_facts(warehouse)
    return validated.report(loaded_count)


def load_facts_in_batches(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, steps: int
) -> Iterator[LoadResult]:
    """Load a large feed in batches of consecutive lines, yielding after each batch is committed.

    An interruption loses at most one batch of work. The final result matches a single ``load_facts`` call.
    """
    for condition in split_id_ranges(lines, "line_id", steps):
        yield load_facts(warehouse, feed, lines.filter(condition))


def retry_rejected(warehouse: Warehouse, feed: Feed) -> LoadResult:
    """Revalidate a fact feed's rejected lines and load those that are now valid.

    Prices often arrive before their company is loaded or the calendar is extended. Lines that are
    still invalid stay rejected, with an updated reason. Duplicates for the same date and company
    are resolved by keeping the line from the earliest delivery.
    """
    rejected_df = warehouse.read(REJECTED_LINES)
    table = feed.target
    retry_df = number_rows(
        rejected_df.filter(f"feed = '{feed.name}'").drop("status"),
        ["delivery", "line_id"],
        "turn",
    )
    validated = ValidatedFeed.of(
        feed, retry_df.selectExpr("turn AS line_id", "raw_line"), warehouse
    )
    new_df = (
        select_new_facts(validated.valid, warehouse.read_days(table, validated.dates))
        .selectExpr(
            "* EXCEPT (line_id)",
            "line_id AS turn",
            f"{validated.new_key(warehouse)} AS {table.key}",
        )
        .join(retry_df.select("turn", "line_id"), "turn")
    )
    still_invalid_df = retry_df.join(
        validated.rejected.selectExpr("line_id AS turn", "status"), "turn"
    ).drop("turn")
    still_rejected_df = rejected_df.filter(f"feed != '{feed.name}'").unionByName(
        still_invalid_df
    )
    with warehouse.transaction():
        loaded_count, _ = run_concurrently(
            warehouse.spark,
            partial(warehouse.append, table, new_df),
            partial(warehouse.replace, REJECTED_LINES, still_rejected_df),
        )
        follow_facts(warehouse)
    return validated.report(loaded_count)
