"""Backfill a backlog of deliveries, with the same result as running each nightly load in order.

A nightly load inserts new companies, applies company changes and then loads facts against the company versions current
at that point. Backfilling months takes the same few Spark jobs as a single day, and produces the same rows and keys as
the nightly loads. The ``delivery_log`` table is committed together with the data and records which days are loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.jobs.derived import follow_facts
from tickmart.operators.joins import union_all
from tickmart.operators.materialize import materialize, materialize_measured
from tickmart.operators.sizing import repartition_small_input
from tickmart.plans import backlog
from tickmart.plans.facts import select_new_facts
from tickmart.plans.history import CHANGE_COLUMNS
from tickmart.plans.validation import validate_company_lines, validate_keyed_lines
from tickmart.schema import (
    APPLIED_CHANGES,
    CHANGE_FEED,
    COMPANY_FEED,
    DELIVERY_DATE_COLUMN,
    DELIVERY_LOG,
    DIM_COMPANY,
    FACT_FEEDS,
    REJECTED_CHANGES,
    REJECTED_LINES,
    Feed,
)
from tickmart.session import run_concurrently
from tickmart.sources.deliveries import DELIVERED_FEEDS, Deliveries
from tickmart.sources.feed_files import parse_fields
from tickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class _FeedResult(NamedTuple):
    """A feed's lines with their validation status (``judged``) and its daily counts (``tally``)."""

    judged: DataFrame
    tally: DataFrame


def _upsert_company_versions(
    warehouse: Warehouse, versions: DataFrame, buckets: Sequence[int]
) -> None:
    warehouse.replace(
        DIM_COMPANY,
        backlog.merge_versions(warehouse.read(DIM_COMPANY, buckets), versions),
        buckets,
    )


def _record_changes(
    warehouse: Warehouse, judged: DataFrame, versions: DataFrame
) -> None:
    """Record the accepted changes, and each rejected change with its earliest rejection reason."""
    warehouse.append(
        APPLIED_CHANGES,
        backlog.with_base_keys(judged.filter("status IS NULL"), versions),
    )
    rejects_by_change = judged.filter("status IS NOT NULL").groupBy(*CHANGE_COLUMNS)
    first_rejects = rejects_by_change.agg(
        F.min_by("status", DELIVERY_DATE_COLUMN).alias("status")
    )
    warehouse.append(
        REJECTED_CHANGES,
        first_rejects.join(warehouse.read(REJECTED_CHANGES), "change_id", "left_anti"),
    )


def _load_facts(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, timelines: backlog.KeyTimelines
) -> _FeedResult:
    table = feed.target
    keyed = timelines.add_keys(
        parse_fields(repartition_small_input(lines, "line_id"), feed)
    )
    validated, metrics = materialize_measured(
        validate_keyed_lines(keyed, feed, warehouse.years),
        dates="collect_set(if(status IS NULL, date_key, NULL))",
    )
    valid = validated.filter("status IS NULL").drop("status", "raw_line")
    new_facts = materialize(
        select_new_facts(
            valid,
            warehouse.read_days(table, metrics["dates"]),
            [DELIVERY_DATE_COLUMN, "line_id"],
        )
    )
    daily_counts = materialize(backlog.tally(feed, lines, validated, new_facts))
    warehouse.append(
        table,
        backlog.with_fact_keys(
            new_facts, daily_counts, table.key, warehouse.last_key(table)
        ),
    )
    return _FeedResult(validated, daily_counts)


def _write_rejects(warehouse: Warehouse, outcomes: Sequence[_FeedResult]) -> None:
    """Write the invalid lines, numbering each delivery (one feed on one day) by date and then by feed order."""
    tagged = [
        [df.withColumn("turn", F.lit(feed_index)) for df in result]
        for feed_index, result in enumerate(outcomes)
    ]
    lines, daily_counts = map(union_all, zip(*tagged))
    delivery_id_sql = f"row_number() OVER (ORDER BY {DELIVERY_DATE_COLUMN}, turn) + {warehouse.last_key(REJECTED_LINES)}L AS delivery"
    deliveries = daily_counts.filter("rejected > 0").selectExpr(
        DELIVERY_DATE_COLUMN, "turn", "feed", delivery_id_sql
    )
    rejected = lines.filter("status IS NOT NULL").join(
        F.broadcast(deliveries), [DELIVERY_DATE_COLUMN, "turn"]
    )
    warehouse.append(REJECTED_LINES, rejected)


def _load_days(
    warehouse: Warehouse, deliveries: Deliveries, days: Sequence[date]
) -> None:
    companies = warehouse.read(DIM_COMPANY)
    changes = deliveries.read(CHANGE_FEED, days)
    company_lines = deliveries.read(COMPANY_FEED, days)
    validated_companies = materialize(validate_company_lines(company_lines))
    new_companies = materialize(
        backlog.find_new_companies(validated_companies, companies)
    )
    validated_changes = materialize(
        backlog.validate_changes(
            changes, warehouse.read(APPLIED_CHANGES), companies, new_companies
        )
    )
    accepted_changes = validated_changes.filter("status IS NULL")
    last_key = warehouse.last_key(DIM_COMPANY)
    versions, metrics = materialize_measured(
        backlog.build_versions(new_companies, accepted_changes, companies, last_key),
        buckets=f"collect_set(if(base_key <= {last_key}, {warehouse.partition_sql(DIM_COMPANY)}, NULL))",
    )
    timelines = backlog.KeyTimelines.of(companies, versions)

    def load_fact_feed(feed: Feed) -> _FeedResult:
        return _load_facts(warehouse, feed, deliveries.read(feed, days), timelines)

    _, _, *fact_results = run_concurrently(
        warehouse.spark,
        partial(_upsert_company_versions, warehouse, versions, metrics["buckets"]),
        partial(_record_changes, warehouse, validated_changes, versions),
        *[partial(load_fact_feed, feed) for feed in FACT_FEEDS],
    )
    company_counts = materialize(
        backlog.tally(COMPANY_FEED, company_lines, validated_companies, new_companies)
    )
    results = [_FeedResult(validated_companies, company_counts), *fact_results]
    change_counts = backlog.tally(
        CHANGE_FEED, changes, validated_changes, accepted_changes
    )
    feed_counts = [change_counts, *(result.tally for result in results)]
    run_concurrently(
        warehouse.spark,
        partial(_write_rejects, warehouse, results),
        partial(
            warehouse.append, DELIVERY_LOG, union_all(feed_counts).hint("rebalance")
        ),
        partial(follow_facts, warehouse),
    )


def get_loaded_days(warehouse: Warehouse) -> set[date]:
    """Return the delivery dates that have already been loaded."""
    return {
        day
        for (day,) in warehouse.read(DELIVERY_LOG)
        .select(DELIVERY_DATE_COLUMN)
        .distinct()
        .collect()
    }


def load_backlog(
    warehouse: Warehouse,
    deliveries: Deliveries,
    until: date | None = None,
    days_per_step: int | None = None,
) -> DataFrame:
    """Load the days after the last loaded day, up to and including ``until``, and return their log entries.

    The log counts the ``lines`` of each day and feed as ``loaded``, ``errors`` or ``skipped`` (too short, duplicate or
    already stored). Invalid lines and rejected changes are stored with their reason, and are not retried if their
    company arrives later.

    All days, or each batch of ``days_per_step``, are committed atomically, so an interrupted run resumes where it
    stopped and no day is applied twice. A loaded day is not reprocessed for late-arriving rows: set ``until`` to a date
    before today while deliveries are still arriving, and use ``reconcile`` to detect late rows.
    Line ids must be unique within each day and feed.
    """
    if days_per_step is not None and days_per_step < 1:
        raise ValueError("A step must take at least one day.")
    loaded_days = get_loaded_days(warehouse)
    watermark = max(loaded_days, default=date.min)
    if missed_days := [
        str(day)
        for day in deliveries.days
        if day < watermark and day not in loaded_days
    ]:
        log.warning(
            "Later days are loaded already, so any rows of %s must be delivered anew",
            ", ".join(missed_days),
        )
    pending_days = [
        day for day in deliveries.days if watermark < day <= (until or date.max)
    ]
    log.info(
        "%d of %d delivery days are to be loaded",
        len(pending_days),
        len(deliveries.days),
    )
    while batch_days := pending_days[:days_per_step]:
        with warehouse.transaction():
            _load_days(warehouse, deliveries, batch_days)
        log.info("Loaded the deliveries from %s to %s", batch_days[0], batch_days[-1])
        pending_days = pending_days[len(batch_days) :]
    log_entries = warehouse.read(DELIVERY_LOG).drop(*DELIVERY_LOG.lineage)
    return log_entries.filter(f"{DELIVERY_DATE_COLUMN} > DATE '{watermark}'").orderBy(
        DELIVERY_DATE_COLUMN, "feed"
    )


def reconcile(warehouse: Warehouse, deliveries: Deliveries) -> DataFrame:
    """Compare the ``delivered`` and ``logged`` line counts for each day and feed, and assign a status.

    The status is ``pending`` after the last loaded day, and ``loaded`` when both sides match. ``late`` means that lines
    arrived after their day was closed and will not be loaded unless redelivered; ``withdrawn`` means that loaded lines
    are no longer in the deliveries; ``altered`` means that the counts match but the content or order differs.
    Counts and checksums are compared in a single pass, and nothing is written.

    The deliveries must have the same source type as the original load (files or landing tables). A log entry without
    a checksum is compared by count only.
    """
    days = deliveries.days or [date.min]
    watermark = max(get_loaded_days(warehouse), default=date.min)
    line_hashes = [
        lines.selectExpr(
            DELIVERY_DATE_COLUMN,
            f"'{feed.name}' AS feed",
            f"{backlog.line_hash_sql(feed, lines)} AS line_hash",
        )
        for feed in DELIVERED_FEEDS
        for lines in [deliveries.read(feed, days)]
    ]
    status_sql = f"""CASE WHEN {DELIVERY_DATE_COLUMN} > DATE '{watermark}' THEN 'pending' WHEN delivered > logged THEN 'late'
        WHEN delivered < logged THEN 'withdrawn' WHEN is_altered THEN 'altered' ELSE 'loaded' END"""
    return (
        union_all([*line_hashes, warehouse.read(DELIVERY_LOG)])
        .groupBy(DELIVERY_DATE_COLUMN, "feed")
        .agg(
            F.expr("count(line_hash) AS delivered"),
            F.expr("coalesce(sum(lines), 0) AS logged"),
            F.expr("sum(line_hash) != sum(checksum) AS is_altered"),
        )
        .selectExpr("* EXCEPT (is_altered)", f"{status_sql} AS status")
        .orderBy(DELIVERY_DATE_COLUMN, "feed")
    )
