"""Streaming jobs for the price feed: latest quotes, sector totals, feed health metrics and price alerts."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickmart.functions.dates import parse_feed_date, utc_date, utc_hour
from tickmart.jobs.load import ValidatedFeed
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import materialize
from tickmart.operators.ordering import aggregate_preceding_rows
from tickmart.operators.selection import first_per_key, last_per_key
from tickmart.plans.star import get_current_keys
from tickmart.plans.validation import parse_closing_quotes, has_missing_fields
from tickmart.schema import (
    BY_MONTH,
    BY_TICKER_HASH,
    DIM_COMPANY,
    FACT_GRAIN,
    PRICE,
    PRICE_FEED,
    Table,
)
from tickmart.session import run_concurrently
from tickmart.sources.upserts import overwrite_keys, materialize_with_partitions
from tickmart.sources.warehouse import Warehouse
from tickmart.streaming.sinks import add_to_totals, build_exactly_once_writer

_QUOTE_COLUMNS = {"trade_date": "date", "close_price": PRICE, "line_id": "bigint"}
_ERROR_COUNT_COLUMNS = ["short_lines", "unknown_tickers", "bad_dates", "late_lines"]
_LINES_PER_CHUNK = 50_000

QUOTE_BOARD = Table(
    "quote_board",
    {
        "ticker": "string",
        **_QUOTE_COLUMNS,
        "received_at": "timestamp",
        "quotes": "bigint",
    },
    divided=BY_TICKER_HASH,
)

SECTOR_CAPS = Table(
    "sector_caps",
    {
        "date_key": "int",
        "sector": "string",
        "companies": "bigint",
        "market_cap": "decimal(38,2)",
    },
)
COUNTED_CAPS = Table(
    "sector_caps_counted", {"date_key": "int", "ticker": "string"}, divided=BY_MONTH
)

FEED_HEALTH = Table(
    "feed_health",
    {
        "hour_start": "timestamp",
        **dict.fromkeys(["lines", *_ERROR_COUNT_COLUMNS], "bigint"),
    },
)

PRICE_ALERTS = Table(
    "price_alerts",
    {
        "line_id": "bigint",
        "ticker": "string",
        "trade_date": "date",
        "previous_close": PRICE,
        "close_price": PRICE,
        "move": "double",
    },
)
_LAST_LIVE_QUOTES = Table(
    "price_alerts_last_quotes",
    {"ticker": "string", **_QUOTE_COLUMNS},
    divided=BY_TICKER_HASH,
)


def latest_quotes(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts each ticker's latest quote into ``QUOTE_BOARD``. Lines may arrive in any order."""
    latest_quote_expr = "max(struct(trade_date, line_id, close_price, received_at))"
    latest_df = (
        parse_closing_quotes(lines, warehouse.years)
        .groupBy("ticker")
        .agg(F.expr(f"{latest_quote_expr} AS newest"), F.expr("count(*) AS quotes"))
        .select("ticker", "newest.*", "quotes")
    )
    return build_exactly_once_writer(
        latest_df,
        warehouse,
        "latest_quotes",
        partial(overwrite_keys, warehouse, QUOTE_BOARD, ["ticker"]),
    )


def sector_caps(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that aggregates the first valid line per ticker and date into ``SECTOR_CAPS``.

    Lines must arrive in order. Counted rows are tracked by ticker, so a company change cannot cause double counting.
    """

    def process_batch(batch_df: DataFrame) -> None:
        validated = ValidatedFeed.of(PRICE_FEED, batch_df, warehouse)
        market_caps = first_per_key(
            validated.valid.select(*FACT_GRAIN, "line_id", "market_cap"),
            FACT_GRAIN,
            "line_id",
        )
        new_market_caps = materialize(
            market_caps.join(warehouse.read(DIM_COMPANY), "company_key")
            .select(*COUNTED_CAPS.columns, "sector", "market_cap")
            .join(
                warehouse.read_days(COUNTED_CAPS, validated.dates),
                COUNTED_CAPS.columns,
                "left_anti",
            )
        )
        increments = new_market_caps.selectExpr(
            "date_key", "sector", "1L AS companies", "market_cap"
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.append, COUNTED_CAPS, new_market_caps),
            partial(
                add_to_totals,
                warehouse,
                SECTOR_CAPS,
                ["date_key", "sector"],
                increments,
            ),
        )

    return build_exactly_once_writer(lines, warehouse, "sector_caps", process_batch)


def feed_health(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that updates hourly line and error counts in ``FEED_HEALTH``.

    An invalid line is counted only under the first check it fails. Lines may arrive in any order.
    """
    conditions = [
        has_missing_fields(PRICE_FEED),
        "company_key IS NULL",
        "day IS NULL",
        "day < received_date",
    ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error}'"
        for error, condition in zip(_ERROR_COUNT_COLUMNS, conditions)
    )

    def process_batch(batch_df: DataFrame) -> None:
        enriched_df = skew_aware_join(
            batch_df,
            get_current_keys(warehouse.read(DIM_COMPANY)),
            ["ticker"],
            "line_id",
        ).withColumns(
            {
                "day": parse_feed_date("trade_date", warehouse.years),
                "received_date": utc_date("received_at"),
                "hour_start": utc_hour("received_at"),
            }
        )
        increments = enriched_df.selectExpr(
            "hour_start", f"CASE {when_clauses} END AS fault"
        ).selectExpr(
            "hour_start",
            "1L AS lines",
            *[
                f"bigint(fault <=> '{error}') AS {error}"
                for error in _ERROR_COUNT_COLUMNS
            ],
        )
        add_to_totals(warehouse, FEED_HEALTH, ["hour_start"], increments)

    return build_exactly_once_writer(lines, warehouse, "feed_health", process_batch)


def detect_price_jumps(
    quotes: DataFrame, threshold: Decimal, lines_per_chunk: int = _LINES_PER_CHUNK
) -> DataFrame:
    """Return live quotes whose relative change from the ticker's previous live quote is at least ``threshold``.

    A quote is live unless an earlier line for its ticker has a later trade date. The previous live quote is
    therefore the maximum of the preceding rows by ``(trade_date, line_id)``, which can be computed in chunks.
    """
    chunk_expr = f"line_id div {lines_per_chunk}"
    quote_expr = "struct(trade_date, line_id, close_price)"
    return (
        aggregate_preceding_rows(
            quotes, ["ticker"], "line_id", chunk_expr, "max", quote_expr, "previous"
        )
        .filter("trade_date >= previous.trade_date")
        .filter(
            f"abs(close_price - previous.close_price) >= {threshold} * previous.close_price"
        )
        .selectExpr(
            *quotes.columns,
            "previous.close_price AS previous_close",
            "double(close_price) / double(previous.close_price) - 1 AS move",
        )
    )


def price_alerts(
    warehouse: Warehouse, lines: DataFrame, threshold: Decimal = Decimal("0.1")
) -> DataStreamWriter:
    """Build a writer that appends price jumps to ``PRICE_ALERTS``. Lines must arrive in order."""

    def process_batch(batch_df: DataFrame) -> None:
        new_quotes, buckets = materialize_with_partitions(
            warehouse, _LAST_LIVE_QUOTES, batch_df
        )
        # The last live quote is the only history needed per ticker. It sorts first, so it never triggers an alert itself.
        previous_quotes = warehouse.read(_LAST_LIVE_QUOTES, buckets).join(
            new_quotes.select("ticker").distinct(), "ticker", "semi"
        )
        quotes = new_quotes.unionByName(previous_quotes)
        last_live_quotes = last_per_key(quotes, ["ticker"], "trade_date", "line_id")
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append, PRICE_ALERTS, detect_price_jumps(quotes, threshold)
            ),
            partial(
                overwrite_keys,
                warehouse,
                _LAST_LIVE_QUOTES,
                ["ticker"],
                last_live_quotes,
            ),
        )

    quotes = parse_closing_quotes(lines, warehouse.years).select(
        "ticker", *_QUOTE_COLUMNS
    )
    return build_exactly_once_writer(quotes, warehouse, "price_alerts", process_batch)
