"""Extract job: convert downloaded payloads into the feed files that the load job reads."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from tickmart.operators.materialize import materialize, observe_metrics
from tickmart.plans import feeds
from tickmart.plans.star import apply_optional_filter
from tickmart.schema import COMPANY_FEED, FINANCIAL_FEED, PRICE_FEED, Feed
from tickmart.session import run_concurrently
from tickmart.sources.feed_files import ExportResult, export_csv

log = logging.getLogger(__name__)

TICKERS_FILE = "tickers.csv"
TICKERS_HEADER = ("Rank", "Symbol", "MarketCap")
INVALID_CAPS_FILE = "unreadable_caps.csv"

# Maps each supported choice to the datasets it selects.
FEED_CHOICES = {
    "stocks": {"stocks"},
    "companies": {"companies"},
    "income": {"income"},
    "balance": {"balance"},
    "financials": {"income", "balance"},
    "all": {"stocks", "companies", "income", "balance"},
}


def export_universe(universe: DataFrame, feed_dir: str) -> ExportResult:
    """Export all symbols ranked by market cap, and list unparseable market caps in a separate file."""

    def export_ranking() -> ExportResult:
        return export_csv(
            feeds.rank_universe(universe).toDF(*TICKERS_HEADER),
            f"{feed_dir}/{TICKERS_FILE}",
        )

    def export_invalid_caps() -> ExportResult:
        invalid_df = (
            feeds.find_unparseable_caps(universe)
            .select("symbol", "market_cap")
            .toDF(*TICKERS_HEADER[1:])
        )
        return export_csv(invalid_df, f"{feed_dir}/{INVALID_CAPS_FILE}")

    ranking, invalid_caps = run_concurrently(
        universe.sparkSession, export_ranking, export_invalid_caps
    )
    log.info("Ranked %d symbols into %s", ranking.row_count, ranking.path)
    if invalid_caps.row_count:
        log.warning(
            "%d market caps are no number; they are listed in %s",
            invalid_caps.row_count,
            invalid_caps.path,
        )
    return ranking


def export_feed(
    df: DataFrame,
    feed: Feed,
    feed_dir: str,
    full_precision: bool = False,
    allow_empty: bool = True,
) -> ExportResult:
    """Write feed rows in download order, which determines the duplicate that a load keeps.

    Price rows, by far the largest feed, are already in that order. For other feeds, ``df`` is read twice because
    the sort samples it first.
    """
    if feed is not PRICE_FEED:
        df = df.orderBy(
            *[column for column in ("payload_id", "position") if column in df.columns]
        )
    observation = None
    if "matched" in df.columns:
        df, observation = observe_metrics(df, matched="count_if(matched)")
    records = (
        feeds.format_feed_fields(df, feed, full_precision)
        .selectExpr(*feed.fields)
        .toDF(*feed.titles)
    )
    result = export_csv(
        records, f"{feed_dir}/{feed.file_name}", feed.separator, allow_empty
    )
    log.info("Exported %d rows to %s", result.row_count, result.path)
    if observation is not None:
        log.info(
            "%d of these statements found a balance sheet", observation.get["matched"]
        )
    return result


def build_feeds(
    payloads: DataFrame,
    universe: DataFrame | None,
    feed_dir: str,
    choices: Collection[str] = ("all",),
    *,
    ticker: str | None = None,
    top: int = 0,
    days: int | None = 1,
    full_precision: bool = False,
) -> dict[str, ExportResult]:
    """Export the selected feeds and return the results keyed by file name. A selected feed must not be empty.

    The feeds cover the ``top`` symbols of the universe by market cap, or all symbols if ``top`` is not
    positive. Passing a ``ticker`` bypasses the universe. ``days`` limits the quotes taken from each
    download; ``None`` means no limit. Balance sheets only enrich income statements, so selecting them
    alone writes no feed.
    """
    if unknown := set(choices) - set(FEED_CHOICES):
        raise ValueError(
            f"Unknown choice {min(unknown)!r}; choose among {', '.join(FEED_CHOICES)}."
        )
    if ticker is None and universe is None:
        raise ValueError("Give a universe or a ticker.")
    datasets = set().union(*(FEED_CHOICES[choice] for choice in choices))
    if ticker is None:
        selected_payloads = feeds.filter_top_payloads(payloads, universe, top)
        export_tasks = {TICKERS_FILE: partial(export_universe, universe, feed_dir)}
    else:
        selected_payloads, export_tasks = (
            apply_optional_filter(payloads, "ticker", ticker),
            {},
        )

    def build_and_export(
        feed: Feed, build_rows: Callable[[DataFrame], DataFrame]
    ) -> ExportResult:
        df = (
            build_rows(selected_payloads)
            if feed is PRICE_FEED
            else materialize(build_rows(selected_payloads))
        )
        return export_feed(df, feed, feed_dir, full_precision, allow_empty=False)

    builders = {
        "companies": (COMPANY_FEED, feeds.company_rows),
        "stocks": (PRICE_FEED, partial(feeds.price_rows, days=days)),
        "income": (
            FINANCIAL_FEED,
            partial(feeds.financial_rows, with_balance="balance" in datasets),
        ),
    }
    export_tasks |= {
        feed.file_name: partial(build_and_export, feed, builder)
        for name, (feed, builder) in builders.items()
        if name in datasets
    }
    return dict(
        zip(
            export_tasks,
            run_concurrently(payloads.sparkSession, *export_tasks.values()),
        )
    )
