"""End-to-end ETL: create the schema, load the calendar, companies and facts, then export the summary reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickmart.jobs.load import (
    LoadResult,
    create_warehouse,
    load_calendar,
    load_companies,
    load_facts,
)
from tickmart.plans import reports
from tickmart.schema import (
    COMPANY_FEED,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FINANCIALS,
    FINANCIAL_FEED,
    PRICE_FEED,
    Feed,
)
from tickmart.session import run_concurrently
from tickmart.sources.feed_files import ExportResult, export_csv, read_feed
from tickmart.sources.warehouse import Warehouse

DAILY_FACT_FEEDS = (PRICE_FEED, FINANCIAL_FEED)


def load_feeds(
    warehouse: Warehouse,
    read_lines: Callable[[Feed], DataFrame],
    load_date: date | None = None,
    fact_feeds: Sequence[Feed] = DAILY_FACT_FEEDS,
) -> list[LoadResult]:
    """Load the calendar, the companies and then each fact feed, reading the feeds with ``read_lines``.

    The run stops at the first failed step. Earlier steps remain committed, and a rerun skips their rows.
    """
    create_warehouse(warehouse)
    results = [
        load_calendar(warehouse),
        load_companies(warehouse, read_lines(COMPANY_FEED), load_date),
    ]
    return results + [
        load_facts(warehouse, feed, read_lines(feed)) for feed in fact_feeds
    ]


def build_summary_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the three post-load reports, keyed by name. Older fact partitions are not scanned."""
    prices, financials = map(warehouse.read_newest, (FACT_DAILY_STOCK, FACT_FINANCIALS))
    companies = warehouse.read(DIM_COMPANY)
    return {
        "market_cap_ranking": reports.market_cap_ranking(prices, companies),
        "sector_breakdown": reports.sector_breakdown(prices, companies),
        "top_revenue": reports.top_revenue(financials, companies),
    }


def export_summary_reports(warehouse: Warehouse) -> list[ExportResult]:
    """Write the summary reports as CSV to the warehouse's ``reports`` directory."""
    export_tasks = [
        partial(export_csv, report, f"{warehouse.root}/reports/{name}.csv")
        for name, report in build_summary_reports(warehouse).items()
    ]
    return run_concurrently(warehouse.spark, *export_tasks)


def run_etl(
    warehouse: Warehouse,
    feed_dir: str,
    load_date: date | None = None,
    fact_feeds: Sequence[Feed] = DAILY_FACT_FEEDS,
    escaped_quotes: bool = False,
    multiline: bool = True,
) -> list[LoadResult]:
    """Load the feed files in ``feed_dir`` and export the summary reports.

    Enable ``escaped_quotes`` for standard CSV files, such as the extract job's output, to preserve quotes in names.
    Disable ``multiline`` for files that have no quoted line breaks but may contain unbalanced quotes.
    """
    read_lines = partial(
        read_feed,
        warehouse.spark,
        feed_dir,
        escaped_quotes=escaped_quotes,
        multiline=multiline,
    )
    results = load_feeds(warehouse, read_lines, load_date, fact_feeds)
    export_summary_reports(warehouse)
    return results
