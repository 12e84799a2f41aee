"""Tables derived from the fact tables. Once created, they are refreshed in the same transaction as the facts."""

from __future__ import annotations

from functools import partial

from tickmart.jobs.indicators import DAILY_INDICATORS, refresh_indicators
from tickmart.jobs.valuations import DERIVED_VALUATIONS, refresh_valuations
from tickmart.session import run_concurrently
from tickmart.sources.month_index import TRADED_MONTHS, refresh_month_index
from tickmart.sources.warehouse import Warehouse

# Maps each derived table to the job that creates or refreshes it.
DERIVED_TABLES = {
    DAILY_INDICATORS.values: refresh_indicators,
    DERIVED_VALUATIONS: refresh_valuations,
    TRADED_MONTHS: refresh_month_index,
}


def follow_facts(warehouse: Warehouse) -> None:
    """Refresh the derived tables that exist in the warehouse. Every job that modifies facts calls this last."""
    refresh_jobs = [
        refresh
        for table, refresh in DERIVED_TABLES.items()
        if table.name in warehouse.table_names()
    ]
    with warehouse.transaction():
        run_concurrently(
            warehouse.spark, *[partial(refresh, warehouse) for refresh in refresh_jobs]
        )
