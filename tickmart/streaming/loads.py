"""Streaming jobs that load the fact and dimension tables of the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickmart.jobs.load import load_facts
from tickmart.jobs.maintain import apply_company_changes
from tickmart.schema import PRICE_FEED, Feed
from tickmart.sources.warehouse import Warehouse
from tickmart.streaming.sinks import build_exactly_once_writer


def fact_load(
    warehouse: Warehouse, lines: DataFrame, feed: Feed = PRICE_FEED
) -> DataStreamWriter:
    """Build a writer that loads a fact feed with the same result as one batch load. Lines must arrive in order."""
    return build_exactly_once_writer(
        lines, warehouse, f"{feed.name}_load", partial(load_facts, warehouse, feed)
    )


def company_history(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Build a writer that applies company changes, tolerating duplicates and propagating late ones to later versions."""
    process_batch = partial(apply_company_changes, warehouse, revise_history=True)
    return build_exactly_once_writer(
        changes, warehouse, "company_history", process_batch
    )
