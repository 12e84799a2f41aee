"""Backfill the company dimension for many delivery dates at once, with the same result as sequential nightly loads.

Each load depends on the previous one only through two values per ticker: whether it has a current version, and that
version's effective date. A ticker never loses its current version, and a change rejected as too early predates the
effective date, so it could not have advanced it. The effective date is therefore a running maximum over the changes
from earlier deliveries, and delivery dates do not have to be processed sequentially.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.intervals import count_leading_matches
from tickmart.operators.joins import skew_aware_join, union_all
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.ordering import number_rows
from tickmart.operators.selection import first_per_key
from tickmart.plans import history
from tickmart.plans.star import get_current_keys
from tickmart.plans.validation import STATUS_SHORT
from tickmart.schema import COMPANY_FEED, DELIVERY_DATE_COLUMN, Feed

_PRECEDING_DAYS_WINDOW = (
    f"ORDER BY {DELIVERY_DATE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_MIN_DAY = -(2**31)


def find_new_companies(company_lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the first valid line, by delivery date and line ID, for each ticker that has no current version."""
    valid_lines = company_lines.filter("status IS NULL").select(
        DELIVERY_DATE_COLUMN, "line_id", *COMPANY_FEED.fields
    )
    first_lines = first_per_key(
        valid_lines, ["ticker"], DELIVERY_DATE_COLUMN, "line_id"
    )
    return first_lines.join(get_current_keys(companies), "ticker", "left_anti")


def validate_changes(
    changes: DataFrame,
    applied_changes: DataFrame,
    companies: DataFrame,
    new_companies: DataFrame,
) -> DataFrame:
    """Return one row per change and delivery date with its validation ``status``, which is null if accepted.

    ``new_companies`` is the output of ``find_new_companies``. Duplicates delivered after a change was applied are skipped.
    """
    columns = [*history.CHANGE_COLUMNS, DELIVERY_DATE_COLUMN]
    new_company_bases = new_companies.selectExpr(
        "ticker",
        f"{DELIVERY_DATE_COLUMN} AS base_date",
        f"{DELIVERY_DATE_COLUMN} AS known_from",
    )
    base_versions = union_all([history.change_bases(companies), new_company_bases])
    status_sql = history.change_status(
        is_unknown=f"base_key IS NULL AND (known_from <= {DELIVERY_DATE_COLUMN}) IS NOT TRUE"
    )

    distinct_changes = (
        changes.select(*columns).filter("change_id IS NOT NULL").distinct()
    )
    pending_changes = distinct_changes.join(
        applied_changes.select("change_id"), "change_id", "left_anti"
    )
    changes_with_base = skew_aware_join(
        pending_changes, base_versions, ["ticker"], "change_id", as_skewed_as=changes
    )
    prior_effective_dates = (
        changes_with_base.groupBy("ticker", DELIVERY_DATE_COLUMN)
        .agg(F.expr(f"max(if({status_sql} IS NULL, changed_on, NULL)) AS newest"))
        .selectExpr(
            "ticker",
            DELIVERY_DATE_COLUMN,
            f"max(newest) OVER (PARTITION BY ticker {_PRECEDING_DAYS_WINDOW}) AS reached",
        )
    )
    accepted_date_sql = f"min(if(status IS NULL, {DELIVERY_DATE_COLUMN}, NULL)) OVER (PARTITION BY change_id)"
    validated_changes = (
        skew_aware_join(
            changes_with_base,
            prior_effective_dates,
            ["ticker", DELIVERY_DATE_COLUMN],
            "change_id",
            as_skewed_as=changes,
        )
        .withColumn("base_date", F.greatest("base_date", "reached"))
        .selectExpr(*columns, f"{status_sql} AS status")
        .selectExpr("*", f"{DELIVERY_DATE_COLUMN} > {accepted_date_sql} AS is_copy")
        .filter("is_copy IS NOT TRUE")
        .drop("is_copy")
    )
    return validated_changes.union(
        changes.filter("change_id IS NULL").selectExpr(*columns, "'no_id'")
    )


def build_versions(
    new_companies: DataFrame,
    accepted_changes: DataFrame,
    companies: DataFrame,
    last_key: int,
) -> DataFrame:
    """Build SCD Type 2 versions from ``new_companies`` and ``accepted_changes``, each with its delivery date.

    Surrogate keys continue from ``last_key`` in delivery order: new companies by line ID, then changes by date and ID.
    ``base_key`` is the version that was current before a delivery's changes, and ``is_base`` marks versions that a
    later delivery builds on. A ticker's effective dates never decrease across deliveries, so it has at most one
    version per delivery date and effective date.
    """
    grouped_changes = accepted_changes.groupBy(
        "ticker", DELIVERY_DATE_COLUMN, F.col("changed_on").alias("effective_date")
    )
    events = union_all(
        [
            new_companies.selectExpr(
                "ticker",
                DELIVERY_DATE_COLUMN,
                f"{DELIVERY_DATE_COLUMN} AS effective_date",
                "line_id",
            ),
            grouped_changes.agg(
                F.expr("min(change_id) AS change_id"), *history.last_values()
            ),
        ]
    ).selectExpr(
        "*", f"2 * unix_date({DELIVERY_DATE_COLUMN}) + int(line_id IS NULL) AS step"
    )
    keyed_events = number_rows(
        events,
        ["step", "effective_date", "line_id", "change_id"],
        "company_key",
        last_key + 1,
    )

    current_versions = companies.join(
        get_current_keys(companies).select("company_key"), "company_key", "left_semi"
    )
    initial_versions = union_all(
        [current_versions.withColumnRenamed("company_key", "origin_key"), new_companies]
    )
    version_window = "PARTITION BY ticker ORDER BY company_key"
    prior_steps_window = "PARTITION BY ticker ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    versions = keyed_events.join(
        initial_versions.select("origin_key", *COMPANY_FEED.fields), "ticker"
    ).selectExpr(
        "company_key",
        *history.values_in_force(version_window),
        "effective_date",
        f"lead(effective_date) OVER ({version_window}) AS expiry_date",
        f"coalesce(max(company_key) OVER ({prior_steps_window}), origin_key) AS base_key",
        "change_id",
        f"(lead(step) OVER ({version_window}) > step) IS TRUE AS is_base",
        DELIVERY_DATE_COLUMN,
    )
    return versions.withColumn("is_current", F.isnull("expiry_date"))


def merge_versions(companies: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge ``versions`` into the dimension, setting the lineage columns of base versions as a nightly load would."""
    lineage_exprs = {
        "base_key": "if(is_base, company_key, base_key)",
        "change_id": "if(is_base, NULL, change_id)",
    }
    with_lineage = versions.withColumns(
        {column: F.expr(sql) for column, sql in lineage_exprs.items()}
    )
    return history.expire_displaced(companies, versions).unionByName(
        with_lineage.drop("is_base", DELIVERY_DATE_COLUMN)
    )


def with_base_keys(accepted_changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``base_key``, the key of the version that each accepted change was applied to."""
    base_keys = (
        versions.filter("change_id IS NOT NULL")
        .select("ticker", DELIVERY_DATE_COLUMN, "base_key")
        .distinct()
    )
    return skew_aware_join(
        accepted_changes, base_keys, ["ticker", DELIVERY_DATE_COLUMN], "change_id"
    )


class KeyTimelines(NamedTuple):
    """Point-in-time lookup of company keys by ticker and delivery date.

    ``timelines`` holds a sorted ``keys`` array of ``(since, company_key)`` per ticker. ``longest`` is the maximum
    array length, and ``size`` is the estimated total size in bytes.
    """

    timelines: DataFrame
    longest: int
    size: int

    @classmethod
    def of(cls, companies: DataFrame, versions: DataFrame) -> KeyTimelines:
        current_keys = get_current_keys(companies).selectExpr(
            "ticker", f"int({_MIN_DAY}) AS since", "company_key"
        )
        timelines, metrics = materialize_measured(
            current_keys.union(
                versions.selectExpr(
                    "ticker", f"unix_date({DELIVERY_DATE_COLUMN})", "company_key"
                )
            )
            .groupBy("ticker", "since")
            .agg(F.expr("max(company_key) AS company_key"))
            .groupBy("ticker")
            .agg(
                F.expr("sort_array(collect_list(struct(since, company_key))) AS keys")
            ),
            longest="coalesce(max(size(keys)), 0)",
            size="coalesce(sum(64 + octet_length(ticker) + 32 * size(keys)), 0)",
        )
        return cls(timelines, **metrics)

    def add_keys(self, lines: DataFrame) -> DataFrame:
        """Add the ``company_key`` that was current after the company changes of each line's delivery date, or null."""
        joined = skew_aware_join(
            lines, self.timelines, ["ticker"], "line_id", table_bytes=self.size
        )
        delivery_day_sql = f"unix_date({DELIVERY_DATE_COLUMN})"
        with_match_count = count_leading_matches(
            joined,
            "keys",
            lambda key: f"{key}.since <= {delivery_day_sql}",
            self.longest,
            "begun",
        )
        return with_match_count.selectExpr(
            *lines.columns, "get(keys, begun - 1).company_key AS company_key"
        )


def line_hash_sql(feed: Feed, lines: DataFrame) -> str:
    """Return SQL that hashes each line's ID and content. The sum of the hashes is an order-independent checksum."""
    columns = (
        ["line_id", "raw_line"] if "raw_line" in lines.columns else feed.landing.columns
    )
    # xxhash64 skips nulls, so without the null flags a value could shift to an adjacent null column undetected.
    hash_inputs = [
        f"{column}, {column} IS NULL" for column in columns if column != "received_at"
    ]
    return f"cast(xxhash64({', '.join(hash_inputs)}) AS decimal(28,0))"


def tally(
    feed: Feed, lines: DataFrame, validated_lines: DataFrame, loaded_lines: DataFrame
) -> DataFrame:
    """Compute load statistics per delivery date: line counts by outcome, checksum, first ID and last loaded ID."""
    metric_inputs = [
        lines.selectExpr(
            DELIVERY_DATE_COLUMN,
            f"{line_hash_sql(feed, lines)} AS line_hash",
            f"{feed.landing.key} AS delivered_id",
        ),
        validated_lines.filter("status IS NOT NULL").select(
            DELIVERY_DATE_COLUMN, "status"
        ),
        loaded_lines.selectExpr(
            DELIVERY_DATE_COLUMN, f"{feed.landing.key} AS loaded_id"
        ),
    ]
    by_delivery_date = union_all(metric_inputs).groupBy(DELIVERY_DATE_COLUMN)
    counts = by_delivery_date.agg(
        F.expr("count(line_hash) AS lines"),
        F.expr("sum(line_hash) AS checksum"),
        F.expr("count(loaded_id) AS loaded"),
        F.expr(f"count_if(status != '{STATUS_SHORT}') AS errors"),
        F.expr("count(status) AS rejected"),
        F.expr("min(delivered_id) AS first_id"),
        F.expr("max(loaded_id) AS last_loaded_id"),
    )
    return counts.selectExpr(
        f"'{feed.name}' AS feed", "*", "lines - loaded - errors AS skipped"
    )


def with_fact_keys(
    facts: DataFrame, days: DataFrame, key_column: str, last_key: int
) -> DataFrame:
    """Assign new ``facts`` the surrogate keys that nightly loads would, increasing by delivery date and line ID.

    ``days`` is the output of ``tally`` for their feed, with one row per delivery date.
    """
    key_offset_sql = f"coalesce(sum(last_loaded_id - first_id + 1) OVER ({_PRECEDING_DAYS_WINDOW}), 0)"
    first_keys = days.selectExpr(
        DELIVERY_DATE_COLUMN,
        "first_id",
        f"{key_offset_sql} + ({last_key + 1}L) AS first_key",
    )
    return facts.join(F.broadcast(first_keys), DELIVERY_DATE_COLUMN).selectExpr(
        "*", f"line_id - first_id + first_key AS {key_column}"
    )
