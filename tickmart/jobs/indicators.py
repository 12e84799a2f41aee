"""Incrementally maintained indicator tables, whose refresh cost scales with the change rather than the full history.

A day's indicators depend on no history beyond the 199 preceding closes. Each indicator table therefore has a small
state table with every ticker's trading days and most recent closes. The state alone is enough to compute and append a
new day, and to detect a redelivered one. For a late, corrected or deleted close, the 199 closes on either side are
read, and the monthly partitions with affected values are rewritten.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.joins import union_all
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.sizing import broadcast_if_few_rows
from tickmart.plans.indicators import (
    MOVING_AVERAGE_WINDOWS,
    with_moving_averages,
    with_rsi,
)
from tickmart.plans.star import TICKER_WINDOW, TICKER_CUMULATIVE_WINDOW, price_series
from tickmart.schema import (
    BY_MONTH,
    BY_TICKER_HASH,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    PRICE,
    Table,
)
from tickmart.session import run_concurrently
from tickmart.sources.upserts import materialize_with_partitions
from tickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TICKER_DATE_KEYS = ["ticker", "date_key"]
AVERAGE_TYPES = {f"moving_avg_{length}": PRICE for length in MOVING_AVERAGE_WINDOWS}
_LOOKBACK_ROWS = max(MOVING_AVERAGE_WINDOWS) - 1
_SORTED_CLOSES_SQL = "sort_array(collect_list(struct(date_key, close_price)))"
_STATE_TYPES = {
    "ticker": "string",
    "days": "array<int>",
    "closes": f"array<struct<date_key int, close_price {PRICE}>>",
}


class IndicatorTable(NamedTuple):
    """A ``values`` table that ``compute`` derives from a price series, and a ``state`` table for incremental updates."""

    values: Table
    state: Table
    compute: Callable[[DataFrame], DataFrame]

    @classmethod
    def named(
        cls,
        name: str,
        column_types: dict[str, str],
        compute: Callable[[DataFrame], DataFrame],
    ) -> IndicatorTable:
        values = Table(
            name,
            {
                "ticker": "string",
                "date_key": "int",
                "close_price": PRICE,
                **column_types,
            },
            divided=BY_MONTH,
        )
        return cls(
            values,
            Table(f"{name}_state", _STATE_TYPES, divided=BY_TICKER_HASH),
            compute,
        )


DAILY_INDICATORS = IndicatorTable.named(
    "daily_indicators",
    {**AVERAGE_TYPES, "rsi": "decimal(6,2)"},
    lambda series: with_rsi(with_moving_averages(series)),
)


def rebuild_indicator_table(
    warehouse: Warehouse, table: IndicatorTable, series: DataFrame
) -> int:
    """Rebuild an indicator table and its state from a full price series, and return the row count."""
    with warehouse.transaction():
        row_count = warehouse.replace(table.values, table.compute(series))
        histories = (
            warehouse.read(table.values)
            .groupBy("ticker")
            .agg(F.expr(f"{_SORTED_CLOSES_SQL} AS history"))
        )
        recent_closes_sql = f"slice(history, -least(size(history), {_LOOKBACK_ROWS}), {_LOOKBACK_ROWS}) AS closes"
        warehouse.replace(
            table.state,
            histories.selectExpr(
                "ticker", "history.date_key AS days", recent_closes_sql
            ),
        )
    return row_count


def _plan_ticker_updates(
    incoming: DataFrame, state: DataFrame, overwrite: bool
) -> DataFrame:
    """List each changed ticker's ``added``, ``altered`` and ``removed`` days, and the closes to fetch (``lacking``).

    No array contains a day twice, so the calendar bounds their size. The state retains closes from ``kept_since`` on.
    """
    removed_sql = "filter(offered, quote -> quote.close_price IS NULL).date_key"
    projections = [
        {"days": "coalesce(days, array())"},
        {
            "added": "array_except(offered.date_key, days)",
            "altered": f"if({overwrite}, array_intersect(offered.date_key, days), array())",
            "removed": removed_sql,
            "merged": "sort_array(array_union(days, offered.date_key))",
        },
        {
            "changed": "added || altered",
            "past": "slice(merged, 1, int(array_position(merged, array_max(days))))",
        },
        {
            "first": f"greatest(int(array_position(merged, array_min(changed))) - {_LOOKBACK_ROWS}, 1)",
            "last": f"int(array_position(merged, array_max(array_intersect(changed, past)))) + {_LOOKBACK_ROWS}",
        },
        {
            "lacking": "array_except(slice(merged, first, last - first + 1), changed || closes.date_key)"
        },
        {"days": "array_except(merged, removed)"},
        {"kept_since": f"coalesce(try_element_at(days, -{_LOOKBACK_ROWS}), 0)"},
    ]
    tickers = incoming.join(state, "ticker", "left")
    for projection in projections:
        tickers = tickers.withColumns(
            {name: F.expr(sql) for name, sql in projection.items()}
        )
    array_columns = [
        "offered",
        "closes",
        "added",
        "altered",
        "removed",
        "lacking",
        "days",
    ]
    return tickers.filter("size(changed) > 0").select(
        "ticker", *array_columns, "kept_since"
    )


def _explode_date_keys(tickers: DataFrame, days: str) -> DataFrame:
    return tickers.selectExpr("ticker", f"explode({days}) AS date_key")


def _collect_date_keys(tickers: DataFrame, days: str) -> list[int]:
    return [
        date_key
        for (date_key,) in _explode_date_keys(tickers, days)
        .select("date_key")
        .distinct()
        .collect()
    ]


def _fetch_missing_closes(
    warehouse: Warehouse, table: IndicatorTable, tickers: DataFrame, size_estimate: int
) -> DataFrame:
    """Read the stored closes from each ticker's first to its last ``lacking`` day, excluding ``altered`` days."""
    range_bounds = ["array_min(lacking) AS since", "array_max(lacking) AS until"]
    missing_ranges = tickers.filter("size(lacking) > 0").selectExpr(
        "ticker", *range_bounds, "altered", "kept_since"
    )
    return (
        warehouse.read_days(table.values, _collect_date_keys(tickers, "lacking"))
        .join(broadcast_if_few_rows(missing_ranges, size_estimate), "ticker")
        .filter(
            "date_key BETWEEN since AND until AND NOT array_contains(altered, date_key)"
        )
    )


def _build_flagged_series(tickers: DataFrame, *fetched: DataFrame) -> DataFrame:
    """Union the incoming, state and fetched closes into a price series with change flags.

    ``is_revised`` marks rows whose window includes a change, ``is_new`` marks days not yet stored, and ``is_recent``
    marks rows to retain in the state. Each day comes from a single source, so it is shuffled only once.
    """
    is_new_sql = "CASE WHEN array_contains(altered, date_key) THEN false WHEN array_contains(added, date_key) THEN true END"
    columns = [*TICKER_DATE_KEYS, "close_price", "date_key >= kept_since AS is_recent"]
    incoming = tickers.selectExpr("*", "inline(offered)").selectExpr(
        *columns, f"{is_new_sql} AS is_new"
    )
    state_closes = tickers.selectExpr("*", "inline(closes)").filter(
        "NOT array_contains(altered, date_key)"
    )
    last_change_sql = (
        f"max(if(is_new IS NULL, NULL, date_key)) OVER ({TICKER_CUMULATIVE_WINDOW})"
    )
    return (
        union_all(
            [
                incoming.filter("is_new IS NOT NULL"),
                *[df.selectExpr(*columns) for df in (state_closes, *fetched)],
            ]
        )
        .selectExpr(
            "*",
            f"({last_change_sql} >= lag(date_key, {_LOOKBACK_ROWS}, 0) OVER ({TICKER_WINDOW})) IS TRUE AS is_revised",
        )
        .filter("close_price IS NOT NULL")
    )


def revise(
    warehouse: Warehouse,
    table: IndicatorTable,
    closes: DataFrame,
    overwrite: bool = False,
) -> int:
    """Merge ``closes`` (one per ticker and day) into an indicator table; return the number of rows inserted or updated.

    Closes for existing days are ignored unless ``overwrite`` is set, in which case a null close deletes its day.
    """
    incoming = closes.groupBy("ticker").agg(F.expr(f"{_SORTED_CLOSES_SQL} AS offered"))
    incoming, buckets = materialize_with_partitions(warehouse, table.state, incoming)
    tickers, plan_metrics = materialize_measured(
        _plan_ticker_updates(incoming, warehouse.read(table.state, buckets), overwrite),
        # Broadcast size estimate: eight altered days take about as much space as one ticker row.
        late="sum(if(size(lacking) > 0, 1 + ceil(size(altered) / 8), 0))",
        shrinking="count_if(size(removed) > 0)",
        buckets=f"collect_set({warehouse.partition_sql(table.state)})",
    )
    if not plan_metrics["buckets"]:
        return 0
    fetched = (
        [_fetch_missing_closes(warehouse, table, tickers, plan_metrics["late"])]
        if plan_metrics["late"]
        else []
    )
    computed, result_metrics = materialize_measured(
        table.compute(_build_flagged_series(tickers, *fetched)).filter(
            "is_revised OR is_recent"
        ),
        revised="count_if(is_revised)",
        months=f"collect_set(if(is_revised AND is_new IS NOT TRUE, {BY_MONTH.sql}, NULL))",
    )

    def write_values() -> None:
        revised = computed.filter("is_revised")
        removed_days = (
            _collect_date_keys(tickers, "removed") if plan_metrics["shrinking"] else []
        )
        months = {
            *result_metrics["months"],
            *(date_key // 100 for date_key in removed_days),
        }
        stale_keys = (
            revised.filter("is_new IS NOT TRUE")
            .select(*TICKER_DATE_KEYS)
            .union(_explode_date_keys(tickers, "removed"))
        )
        unchanged = warehouse.read(table.values, months).join(
            stale_keys, TICKER_DATE_KEYS, "left_anti"
        )
        warehouse.replace(table.values, union_all([revised, unchanged]), months)

    def write_state() -> None:
        recent_closes = (
            computed.filter("is_recent")
            .groupBy("ticker")
            .agg(F.expr(f"{_SORTED_CLOSES_SQL} AS closes"))
        )
        changed = tickers.select("ticker", "days").join(recent_closes, "ticker", "left")
        unchanged = warehouse.read(table.state, plan_metrics["buckets"]).join(
            tickers.select("ticker"), "ticker", "left_anti"
        )
        warehouse.replace(
            table.state, union_all([changed, unchanged]), plan_metrics["buckets"]
        )

    with warehouse.transaction():
        run_concurrently(warehouse.spark, write_values, write_state)
    return result_metrics["revised"]


def _find_changed_closes(warehouse: Warehouse, months: Collection[int]) -> DataFrame:
    """Return the closes in ``months`` that differ from ``DAILY_INDICATORS``, with null for a deleted close."""
    series = price_series(
        warehouse.read(FACT_DAILY_STOCK, months), warehouse.read(DIM_COMPANY)
    )
    existing = warehouse.read(DAILY_INDICATORS.values, months).selectExpr(
        *TICKER_DATE_KEYS, "close_price AS held_close"
    )
    return (
        series.join(existing, TICKER_DATE_KEYS, "full")
        .filter("NOT close_price <=> held_close")
        .drop("held_close")
    )


def refresh_indicators(warehouse: Warehouse) -> int:
    """Refresh the moving averages and RSI for every trading day, and return the number of rows written.

    The first run reads all prices. Later runs read only the appended data or, if a month was rewritten, diff all
    changed months, so that no day is computed twice. Rerunning without new changes is a no-op.
    """
    table = DAILY_INDICATORS
    changes = warehouse.changes_since(DAILY_INDICATORS.values, FACT_DAILY_STOCK)
    build_series = partial(price_series, companies=warehouse.read(DIM_COMPANY))
    row_count = 0
    with warehouse.transaction():
        if changes is None:
            row_count = rebuild_indicator_table(
                warehouse, table, build_series(warehouse.read(FACT_DAILY_STOCK))
            )
        elif changes.rewritten:
            row_count = revise(
                warehouse,
                table,
                _find_changed_closes(warehouse, changes.partitions),
                overwrite=True,
            )
        elif changes.appended:
            row_count = revise(
                warehouse,
                table,
                build_series(
                    warehouse.read_folders(FACT_DAILY_STOCK, changes.appended)
                ),
            )
        warehouse.record_source(table.values, FACT_DAILY_STOCK)
    log.info("%s: %d rows written", table.values.name, row_count)
    return row_count
