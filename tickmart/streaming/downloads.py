"""Streaming jobs for API payloads. Deduplication keeps the earliest download, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickmart.functions.dates import parse_feed_date
from tickmart.functions.finance import statement_ratios
from tickmart.operators.joins import union_all
from tickmart.operators.selection import first_per_key, filter_without_pushdown
from tickmart.operators.sizing import repartition_small_input
from tickmart.schema import API_PAYLOADS, Partitioning, Table
from tickmart.session import run_concurrently
from tickmart.sources.payloads import (
    QUOTE_PRICE_COLUMNS,
    balance_sheets,
    daily_quotes,
    has_quote_line,
    income_statements,
)
from tickmart.sources.upserts import upsert
from tickmart.sources.warehouse import Warehouse
from tickmart.streaming.sinks import build_exactly_once_writer

_DAY = ["ticker", "trade_date"]
_QUARTER = ["ticker", "quarter_end"]

QUOTES = Table(
    "payload_quotes",
    {"ticker": "string", "trade_date": "date", "payload_id": "bigint"}
    | {
        **dict.fromkeys(QUOTE_PRICE_COLUMNS, "double"),
        "volume": "bigint",
        "daily_return": "double",
    },
    divided=Partitioning(
        "period", "year(trade_date) * 100 + month(trade_date)", ("trade_date",)
    ),
)

BODIES_WITHOUT_QUOTES = Table("bodies_without_quotes", API_PAYLOADS.types)

_STATEMENT_SOURCES = {
    "income": (income_statements, ["revenue", "net_income"]),
    "balance": (balance_sheets, ["total_assets", "total_liabilities"]),
}

MERGED_STATEMENTS = Table(
    "merged_statements",
    {
        **dict.fromkeys(_QUARTER, "string"),
        **dict.fromkeys(["income_payload_id", "balance_payload_id"], "bigint"),
        **dict.fromkeys(
            [
                "revenue",
                "net_income",
                "total_assets",
                "total_liabilities",
                "roe",
                "roa",
            ],
            "double",
        ),
    },
    divided=Partitioning(
        "year", "coalesce(try_cast(left(quarter_end, 4) AS int), 0)", ("quarter_end",)
    ),
)


def payload_quotes(warehouse: Warehouse, payloads: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts one row per ticker and date into ``QUOTES`` and quarantines payloads without quotes.

    The query is stateless because its state would be as large as the table. Each batch reads the monthly
    partitions it touches and appends new rows. A partition is rewritten only when an earlier download
    replaces a later one.
    """

    def process_batch(batch_df: DataFrame) -> None:
        quotes = daily_quotes(repartition_small_input(batch_df, "payload_id"))
        parsed_quotes = quotes.withColumn(
            "trade_date", parse_feed_date("trade_date", warehouse.years)
        )
        earliest_quotes = first_per_key(
            filter_without_pushdown(parsed_quotes, "trade_date IS NOT NULL"),
            _DAY,
            "payload_id",
            "position",
        )
        run_concurrently(
            warehouse.spark,
            partial(
                upsert,
                warehouse,
                QUOTES,
                _DAY,
                earliest_quotes,
                replaces="payload_id < held.payload_id",
            ),
            partial(
                warehouse.append,
                BODIES_WITHOUT_QUOTES,
                batch_df.filter(~has_quote_line()),
            ),
        )

    return build_exactly_once_writer(
        payloads.filter("endpoint = 'daily'"),
        warehouse,
        "payload_quotes",
        process_batch,
    )


def statement_merge(warehouse: Warehouse, payloads: DataFrame) -> DataStreamWriter:
    """Build a writer that merges income statements and balance sheets into ``MERGED_STATEMENTS``.

    Spark's state store holds the earliest statement of each type per ticker and quarter. A row is appended
    once both types have arrived. Its year partition is rewritten only if an earlier download arrives later.
    """
    statements = union_all(
        parse(payloads).selectExpr(
            "ticker",
            "fiscal_date AS quarter_end",
            f"struct(payload_id AS {source}_payload_id, position AS {source}_position, {', '.join(amount_columns)}) AS {source}",
        )
        for source, (parse, amount_columns) in _STATEMENT_SOURCES.items()
    )
    merged = (
        statements.groupBy(*_QUARTER)
        .agg(F.expr("min(income) AS income"), F.expr("min(balance) AS balance"))
        .filter("income IS NOT NULL AND balance IS NOT NULL")
        .select(*_QUARTER, "income.*", "balance.*")
        .withColumns(statement_ratios("roe", "roa"))
    )
    return build_exactly_once_writer(
        merged,
        warehouse,
        "statement_merge",
        partial(upsert, warehouse, MERGED_STATEMENTS, _QUARTER),
    )
