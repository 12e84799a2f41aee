"""Incrementally update moving averages as new and backfilled prices arrive.

A batch of on-time or duplicate quotes never reads the averages table and at most appends to it. For a late quote,
only the surrounding closing prices are read, regardless of how late it is. See ``jobs.indicators`` for details.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickmart.functions.dates import to_date_key
from tickmart.jobs.indicators import (
    AVERAGE_TYPES,
    TICKER_DATE_KEYS,
    IndicatorTable,
    rebuild_indicator_table,
    revise,
)
from tickmart.operators.selection import first_per_key
from tickmart.plans.indicators import with_moving_averages
from tickmart.plans.star import get_current_keys, price_series
from tickmart.plans.validation import parse_closing_quotes
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK
from tickmart.sources.warehouse import Warehouse
from tickmart.streaming.sinks import build_exactly_once_writer

_LIVE_INDICATOR_TABLE = IndicatorTable.named(
    "live_moving_averages", AVERAGE_TYPES, with_moving_averages
)
LIVE_AVERAGES = _LIVE_INDICATOR_TABLE.values
RECENT_CLOSES = _LIVE_INDICATOR_TABLE.state


def initialize_moving_averages(warehouse: Warehouse) -> None:
    """Build ``LIVE_AVERAGES`` from stored prices on first run or reset, or from its own rows if state is missing."""
    if not warehouse.folders(LIVE_AVERAGES):
        rebuild_indicator_table(
            warehouse,
            _LIVE_INDICATOR_TABLE,
            price_series(warehouse.read(FACT_DAILY_STOCK), warehouse.read(DIM_COMPANY)),
        )
    elif not warehouse.folders(RECENT_CLOSES):
        rebuild_indicator_table(
            warehouse,
            _LIVE_INDICATOR_TABLE,
            warehouse.read(LIVE_AVERAGES).select(*TICKER_DATE_KEYS, "close_price"),
        )


def add_quotes(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Update ``LIVE_AVERAGES`` with the first quote per ticker and date, skipping unknown tickers and stored dates."""
    current_keys = get_current_keys(warehouse.read(DIM_COMPANY))
    revise(
        warehouse,
        _LIVE_INDICATOR_TABLE,
        first_per_key(quotes, TICKER_DATE_KEYS, "line_id").join(
            current_keys, "ticker", "semi"
        ),
    )


def moving_averages(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that updates ``LIVE_AVERAGES``. Lines must arrive in order but may be arbitrarily backdated."""
    initialize_moving_averages(warehouse)
    quotes = parse_closing_quotes(lines, warehouse.years).select(
        "ticker", to_date_key("trade_date").alias("date_key"), "close_price", "line_id"
    )
    return build_exactly_once_writer(
        quotes, warehouse, "moving_averages", partial(add_quotes, warehouse)
    )
