"""Incrementally maintained daily valuation ratios. Refresh cost scales with the changes, not the full history.

A day's ratios depend on its market cap and its ticker's last four statements, regardless of their age. The table
therefore stores each day's market cap, and a state table holds the statement figures, bucketed by ticker. A new day
is computed from its ticker's bucket and appended. A new, late or restated statement affects the days up to the fourth
statement after it. Those days are recomputed from their stored market caps, and only month partitions with changed
values are rewritten. Ratios are much larger to shuffle than their inputs, so those months are recomputed after
repartitioning for the write.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.jobs.indicators import TICKER_DATE_KEYS
from tickmart.operators.joins import union_all
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.sizing import broadcast_if_few_rows
from tickmart.plans.fundamentals import (
    VALUATION_INPUT_COLUMNS,
    VALUATION_RATIOS,
    with_valuation_ratios,
)
from tickmart.plans.star import get_market_cap_series, get_statement_series
from tickmart.schema import (
    BY_MONTH,
    BY_TICKER_HASH,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FINANCIALS,
    MONEY,
    Table,
)
from tickmart.sources.upserts import upsert, materialize_with_partitions
from tickmart.sources.warehouse import TableChanges, Warehouse

log = logging.getLogger(__name__)

_SOURCE_TABLES = (FACT_DAILY_STOCK, FACT_FINANCIALS)
_KEY_TYPES = {"ticker": "string", "date_key": "int"}
_MAX_DATE_KEY = 9999_12_31

DERIVED_VALUATIONS = Table(
    "derived_valuations",
    {
        **_KEY_TYPES,
        "market_cap": MONEY,
        "statement_date_key": "int",
        **dict.fromkeys(VALUATION_RATIOS, "double"),
    },
    divided=BY_MONTH,
)
VALUATION_STATE = Table(
    "derived_valuations_state",
    {**_KEY_TYPES, **dict.fromkeys(VALUATION_INPUT_COLUMNS, MONEY)},
    divided=BY_TICKER_HASH,
)


def _read_statements(
    warehouse: Warehouse, months: Collection[int] | None = None
) -> DataFrame:
    return get_statement_series(
        warehouse.read(FACT_FINANCIALS, months),
        warehouse.read(DIM_COMPANY),
        *VALUATION_INPUT_COLUMNS,
    )


def _compute_partitioned_ratios(
    warehouse: Warehouse, market_caps_df: DataFrame, statements_df: DataFrame
) -> DataFrame:
    return with_valuation_ratios(
        market_caps_df, statements_df, partial(warehouse.gather, DERIVED_VALUATIONS)
    )


def _rebuild_valuations(warehouse: Warehouse) -> int:
    warehouse.replace(VALUATION_STATE, _read_statements(warehouse))
    market_caps_df = get_market_cap_series(
        warehouse.read(FACT_DAILY_STOCK), warehouse.read(DIM_COMPANY)
    )
    ratios_df = _compute_partitioned_ratios(
        warehouse, market_caps_df, warehouse.read(VALUATION_STATE)
    )
    return warehouse.replace(DERIVED_VALUATIONS, ratios_df, gathered=True)


def _compute_valuations(warehouse: Warehouse, market_caps_df: DataFrame) -> DataFrame:
    """Add ratios to the given market caps, partitioned by month. Only their tickers' state buckets are read."""
    market_caps_df, buckets = materialize_with_partitions(
        warehouse, VALUATION_STATE, market_caps_df
    )
    statements_df = warehouse.read(VALUATION_STATE, buckets).join(
        market_caps_df.select("ticker").distinct(), "ticker", "semi"
    )
    return _compute_partitioned_ratios(warehouse, market_caps_df, statements_df)


def _recompute_valuations(warehouse: Warehouse, months: Collection[int]) -> DataFrame:
    """Recompute the ratios of all rows in ``months`` from their stored market caps, partitioned by month."""
    market_caps_df = warehouse.read(DERIVED_VALUATIONS, months).select(
        *TICKER_DATE_KEYS, "market_cap"
    )
    statements_df = warehouse.read(VALUATION_STATE).filter(
        f"date_key <= {100 * max(months) + 99}"
    )
    return _compute_partitioned_ratios(warehouse, market_caps_df, statements_df)


def _find_changed_statements(
    warehouse: Warehouse, months: Collection[int]
) -> DataFrame:
    """Return the statements in ``months`` that differ from the state table. ``figures`` is null for deletions."""
    figures_expr = f"struct({', '.join(VALUATION_INPUT_COLUMNS)})"
    state_df = warehouse.read(VALUATION_STATE).filter(
        F.expr(BY_MONTH.sql).isin(sorted(months))
    )
    return (
        _read_statements(warehouse, months)
        .selectExpr(*TICKER_DATE_KEYS, f"{figures_expr} AS figures")
        .join(
            state_df.selectExpr(*TICKER_DATE_KEYS, f"{figures_expr} AS held"),
            TICKER_DATE_KEYS,
            "full",
        )
        .filter("NOT figures <=> held")
        .drop("held")
    )


def _affected_date_ranges(changed: DataFrame, statements_df: DataFrame) -> DataFrame:
    """Return the date range ``[since, before)`` that the ``changed`` statements can affect for each ticker."""
    later_dates_expr = (
        "sort_array(collect_list(if(date_key > last_changed, date_key, NULL)))"
    )
    return (
        changed.groupBy("ticker")
        .agg(F.expr("min(date_key) AS since"), F.expr("max(date_key) AS last_changed"))
        .join(statements_df, "ticker", "left")
        .groupBy("ticker", "since")
        .agg(
            F.expr(
                f"coalesce(try_element_at({later_dates_expr}, 4), {_MAX_DATE_KEY}) AS before"
            )
        )
    )


def _apply_statement_changes(
    warehouse: Warehouse, months: Collection[int], skipped_months: Collection[int]
) -> int:
    """Merge statement changes in ``months`` into the state table and upsert affected days not in ``skipped_months``."""
    changed_df, buckets = materialize_with_partitions(
        warehouse, VALUATION_STATE, _find_changed_statements(warehouse, months)
    )
    if not buckets:
        return 0
    upserts_df = changed_df.filter("figures IS NOT NULL").select(
        *TICKER_DATE_KEYS, "figures.*"
    )
    unchanged_df = warehouse.read(VALUATION_STATE, buckets).join(
        changed_df, TICKER_DATE_KEYS, "left_anti"
    )
    warehouse.replace(VALUATION_STATE, union_all([upserts_df, unchanged_df]), buckets)

    date_ranges_df, metrics = materialize_measured(
        _affected_date_ranges(changed_df, warehouse.read(VALUATION_STATE, buckets)),
        tickers="count(*)",
        spans="collect_set(array(since div 100, before div 100))",
    )
    candidate_months = (
        warehouse.folders_by_partition(DERIVED_VALUATIONS).keys() - skipped_months
    )
    if not (
        affected_months := [
            month
            for month in candidate_months
            if any(first <= month <= last for first, last in metrics["spans"])
        ]
    ):
        return 0
    date_ranges_df = broadcast_if_few_rows(date_ranges_df, metrics["tickers"])
    existing_df = (
        warehouse.read(DERIVED_VALUATIONS, affected_months)
        .selectExpr("*", "struct(*) AS held")
        .join(date_ranges_df, "ticker")
    )
    market_caps_df = existing_df.filter(
        "date_key >= since AND date_key < before"
    ).select(*TICKER_DATE_KEYS, "market_cap", "held")
    updates_df = with_valuation_ratios(
        market_caps_df,
        warehouse.read(VALUATION_STATE, buckets).join(date_ranges_df, "ticker", "semi"),
    )
    return upsert(
        warehouse,
        DERIVED_VALUATIONS,
        TICKER_DATE_KEYS,
        updates_df,
        "true",
        partial(_recompute_valuations, warehouse),
    )


def _apply_market_cap_changes(warehouse: Warehouse, changes: TableChanges) -> int:
    """Recompute rewritten months, and value appended prices only where their ticker and date have no row yet."""
    companies_df = warehouse.read(DIM_COMPANY)
    row_count = 0
    if changes.rewritten:
        market_caps_df = get_market_cap_series(
            warehouse.read(FACT_DAILY_STOCK, changes.rewritten), companies_df
        )
        row_count += warehouse.replace(
            DERIVED_VALUATIONS,
            _compute_valuations(warehouse, market_caps_df),
            changes.rewritten,
            gathered=True,
        )
    if changes.appended:
        prices_df = warehouse.read_folders(FACT_DAILY_STOCK, changes.appended)
        date_keys = [
            date_key
            for (date_key,) in prices_df.select("date_key").distinct().collect()
        ]
        existing_df = warehouse.read_days(DERIVED_VALUATIONS, date_keys)
        new_df = get_market_cap_series(prices_df, companies_df).join(
            existing_df, TICKER_DATE_KEYS, "left_anti"
        )
        row_count += warehouse.append(
            DERIVED_VALUATIONS, _compute_valuations(warehouse, new_df), gathered=True
        )
    return row_count


def refresh_valuations(warehouse: Warehouse) -> int:
    """Refresh the valuation ratios for all trading days and return the number of rows inserted or updated.

    The first call reads all market caps and statements. Later calls read only the changes since the last refresh,
    so a rerun is a no-op. All rows in a month whose prices were rewritten count as updated.
    """
    price_changes, statement_changes = (
        warehouse.changes_since(DERIVED_VALUATIONS, source) for source in _SOURCE_TABLES
    )
    with warehouse.transaction():
        if price_changes is None or statement_changes is None:
            row_count = _rebuild_valuations(warehouse)
        else:
            months = statement_changes.partitions
            row_count = (
                _apply_statement_changes(warehouse, months, price_changes.rewritten)
                if months
                else 0
            )
            row_count += _apply_market_cap_changes(warehouse, price_changes)
        for source in _SOURCE_TABLES:
            warehouse.record_source(DERIVED_VALUATIONS, source)
    log.info("%s: %d rows written", DERIVED_VALUATIONS.name, row_count)
    return row_count
