"""Batch job entry points, each taking a Spark session and a dataset directory.

Each function runs its job in a scratch warehouse initialized from the dataset's tables and returns
the job's output. This previews a run without modifying the dataset.
The database functions do write to the session's configured database, if there is one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.functions.text import to_csv_line
from tickmart.jobs import backlog, etl, extract, indicators, load, valuations
from tickmart.operators.joins import union_all
from tickmart.operators.materialize import materialize, scratch_folder
from tickmart.plans import feeds, reports
from tickmart.schema import (
    API_PAYLOADS,
    COMPANY_CHANGES,
    COMPANY_FEED,
    DELIVERY_DATE_COLUMN,
    DIM_COMPANY,
    DIM_DATE,
    FACT_DAILY_STOCK,
    FACT_FEEDS,
    FACT_FINANCIALS,
    FACT_GRAIN,
    FACT_TABLES,
    FACT_VALUATION,
    FINANCIAL_FEED,
    PRICE_FEED,
    SEED_ROWS,
    TICKER_UNIVERSE,
    VALUATION_FEED,
    Feed,
    Table,
)
from tickmart.sources.database import trial_database
from tickmart.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickmart.sources.deliveries import (
    DELIVERED_FEEDS,
    Deliveries,
    read_landed_deliveries,
)
from tickmart.sources.feed_files import read_export
from tickmart.sources.month_index import TRADED_MONTHS, refresh_month_index
from tickmart.sources.warehouse import Warehouse

# Default load date for pending feeds.
LOAD_DATE = date(2026, 8, 20)

# For each exported file: its columns, and the control total column that consumers can sum to reconcile a delivery.
_CONTROL_TOTALS = {
    extract.TICKERS_FILE: (["rank", "ticker", "market_cap"], "market_cap"),
    COMPANY_FEED.file_name: (COMPANY_FEED.fields, "employees"),
    PRICE_FEED.file_name: (PRICE_FEED.fields, "volume"),
    FINANCIAL_FEED.file_name: (FINANCIAL_FEED.fields, "revenue"),
}


def _read_selected_payloads(
    spark: SparkSession, data_dir: str, top: int = 0
) -> DataFrame:
    return feeds.filter_top_payloads(
        *read_tables(spark, data_dir, API_PAYLOADS, TICKER_UNIVERSE), top
    )


def _export_and_return_rows(df: DataFrame, feed: Feed) -> DataFrame:
    df = materialize(df)
    extract.export_feed(df, feed, scratch_folder(df.sparkSession, "feeds"))
    return df


def build_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full extract and return the row count, distinct ticker count and control total of each feed."""
    payloads_df, universe_df = read_tables(
        spark, data_dir, API_PAYLOADS, TICKER_UNIVERSE
    )
    exports = extract.build_feeds(
        payloads_df, universe_df, scratch_folder(spark, "feeds")
    )
    records_df = union_all(
        read_export(spark, exports[file_name].path, columns).selectExpr(
            f"'{file_name.removesuffix('.csv')}' AS feed",
            "ticker",
            f"double({control_column}) AS control",
        )
        for file_name, (columns, control_column) in _CONTROL_TOTALS.items()
    )
    return records_df.groupBy("feed").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT ticker) AS tickers"),
        F.expr("sum(control) AS control_total"),
    )


def build_company_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the company feed and return its rows."""
    return _export_and_return_rows(
        feeds.company_rows(_read_selected_payloads(spark, data_dir)), COMPANY_FEED
    )


def build_price_feed(
    spark: SparkSession, data_dir: str, days: int | None = None
) -> DataFrame:
    """Export every downloaded quote as the price feed, and return its rows before rounding."""
    return _export_and_return_rows(
        feeds.price_rows(_read_selected_payloads(spark, data_dir), days), PRICE_FEED
    )


def build_top_price_feed(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Export the one-day price feed for the largest companies, and return its formatted rows."""
    prices_df = _export_and_return_rows(
        feeds.price_rows(_read_selected_payloads(spark, data_dir, top), days=1),
        PRICE_FEED,
    )
    return feeds.format_feed_fields(prices_df, PRICE_FEED).select(
        "payload_id", *PRICE_FEED.fields
    )


def build_financial_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export income statements merged with balance sheets, and return the rows before rounding."""
    return _export_and_return_rows(
        feeds.financial_rows(_read_selected_payloads(spark, data_dir)), FINANCIAL_FEED
    )


def build_income_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the financial feed from income statements only, and return its CSV lines."""
    income_df = _export_and_return_rows(
        feeds.financial_rows(
            _read_selected_payloads(spark, data_dir), with_balance=False
        ),
        FINANCIAL_FEED,
    )
    csv_line = to_csv_line(FINANCIAL_FEED.fields).alias("line")
    return feeds.format_feed_fields(income_df, FINANCIAL_FEED).select(
        "payload_id", "position", csv_line
    )


def payloads_to_sector_report(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Export feeds from the API payloads, load them into an empty warehouse, and return the sector breakdown."""
    feed_dir = scratch_folder(spark, "feeds")
    warehouse = create_scratch_warehouse(spark, data_dir)
    extract.build_feeds(
        *read_tables(spark, data_dir, API_PAYLOADS, TICKER_UNIVERSE), feed_dir
    )
    etl.run_etl(warehouse, feed_dir, load_date, escaped_quotes=True)
    return reports.sector_breakdown(
        warehouse.read(FACT_DAILY_STOCK), warehouse.read(DIM_COMPANY)
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed a warehouse twice to simulate a rerun, and return the seeded dimension rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    seed_df = read_table(spark, data_dir, SEED_ROWS)
    for _ in range(2):
        load.create_warehouse(warehouse, seed_df)
    dimensions_df = union_all(
        warehouse.read(table)
        .withColumnsRenamed(
            {
                table.key: "surrogate_key",
                **{column: field for field, column in column_mapping.items()},
            }
        )
        .withColumn("dimension_name", F.lit(dimension_name))
        for dimension_name, (table, column_mapping) in load.SEED_TARGETS.items()
    )
    return dimensions_df.select(
        "dimension_name",
        "surrogate_key",
        "code",
        "title",
        "country",
        "time_zone",
        "effective_date",
    )


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the date dimension and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, FACT_DAILY_STOCK)
    load.load_calendar(warehouse)
    return warehouse.read(DIM_DATE)


def load_companies(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Load the company feed and return the full company dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY)
    load.load_companies(
        warehouse, read_table(spark, data_dir, COMPANY_FEED.landing), load_date
    )
    return warehouse.read(DIM_COMPANY).drop(*DIM_COMPANY.lineage)


def _load_new_facts(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, feed.target)
    load.load_facts(warehouse, feed, read_table(spark, data_dir, feed.landing))
    return (
        warehouse.read(feed.target)
        .filter("line_id IS NOT NULL")
        .drop(*feed.target.lineage)
    )


def load_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price feed and return the inserted rows."""
    return _load_new_facts(spark, data_dir, PRICE_FEED)


def load_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the financial feed and return the inserted rows."""
    return _load_new_facts(spark, data_dir, FINANCIAL_FEED)


def load_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valuation feed and return the inserted rows."""
    return _load_new_facts(spark, data_dir, VALUATION_FEED)


def retry_rejected_prices(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Load prices before their companies, retry the rejected lines, and return the recovered rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK)
    load.load_facts(
        warehouse, PRICE_FEED, read_table(spark, data_dir, PRICE_FEED.landing)
    )
    load.load_companies(
        warehouse, read_table(spark, data_dir, COMPANY_FEED.landing), load_date
    )
    is_recovered = f"{FACT_DAILY_STOCK.key} > {warehouse.last_key(FACT_DAILY_STOCK)}"
    load.retry_rejected(warehouse, PRICE_FEED)
    recovered_df = warehouse.read(FACT_DAILY_STOCK).filter(is_recovered)
    return recovered_df.select(*FACT_GRAIN, "line_id", *FACT_DAILY_STOCK.measures)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a batched price load after its first batch, rerun the load, and aggregate the table by date."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK)
    lines_df = read_table(spark, data_dir, PRICE_FEED.landing)
    next(load.load_facts_in_batches(warehouse, PRICE_FEED, lines_df, steps=4))
    warehouse = warehouse.reopen()
    load.load_facts(warehouse, PRICE_FEED, lines_df)
    return (
        warehouse.read(FACT_DAILY_STOCK)
        .groupBy("date_key")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT company_key) AS companies"),
            F.expr("cast(sum(close_price) AS decimal(28,2)) AS close_total"),
        )
    )


def recent_prices_after_load(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Load the price feed and return the most recent rows, scanning as few month partitions as possible."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK)
    load.load_facts(
        warehouse, PRICE_FEED, read_table(spark, data_dir, PRICE_FEED.landing)
    )
    return reports.recent_prices(
        warehouse.stretches(FACT_DAILY_STOCK), warehouse.read(DIM_COMPANY), ticker
    )


def traded_months_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the months in which each ticker has prices, load the price feed, and return the updated index."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK)
    refresh_month_index(warehouse)
    load.load_facts(
        warehouse, PRICE_FEED, read_table(spark, data_dir, PRICE_FEED.landing)
    )
    return warehouse.read(TRADED_MONTHS)


def _setup_backlog(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Deliveries]:
    landing_dfs = {
        feed: read_table(spark, data_dir, feed.landing) for feed in DELIVERED_FEEDS
    }
    return create_scratch_warehouse(
        spark, data_dir, DIM_COMPANY, *FACT_TABLES
    ), read_landed_deliveries(landing_dfs)


def catch_up_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending deliveries as if loaded nightly, and return the inserted facts with their company versions."""
    warehouse, deliveries = _setup_backlog(spark, data_dir)
    backlog.load_backlog(warehouse, deliveries)
    inserted_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS fact_table",
            "line_id",
            DELIVERY_DATE_COLUMN,
            *FACT_GRAIN,
        )
        for table in FACT_TABLES
    ).filter(f"{DELIVERY_DATE_COLUMN} IS NOT NULL")
    version_columns = ["ticker", "effective_date", "expiry_date", "is_current"]
    return inserted_df.join(warehouse.read(DIM_COMPANY), "company_key").select(
        *inserted_df.columns, *version_columns
    )


def catch_up_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending deliveries as if loaded nightly, and return the full company dimension."""
    warehouse, deliveries = _setup_backlog(spark, data_dir)
    backlog.load_backlog(warehouse, deliveries)
    return warehouse.read(DIM_COMPANY).drop(*DIM_COMPANY.lineage)


def catch_up_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pending deliveries as if loaded nightly, and return line counts by outcome for each date and feed."""
    return backlog.load_backlog(*_setup_backlog(spark, data_dir))


def _read_valuation_ratios(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(valuations.DERIVED_VALUATIONS).drop("market_cap")


def derive_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily valuation ratios derived from market caps and financial statements, and return them."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS
    )
    valuations.refresh_valuations(warehouse)
    return _read_valuation_ratios(warehouse)


def valuations_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valuation ratios, load prices and then statements, and return the incrementally updated ratios."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS
    )
    valuations.refresh_valuations(warehouse)
    for feed in (PRICE_FEED, FINANCIAL_FEED):
        load.load_facts(warehouse, feed, read_table(spark, data_dir, feed.landing))
    return _read_valuation_ratios(warehouse)


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of moving averages and relative strength, and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK)
    indicators.refresh_indicators(warehouse)
    return warehouse.read(indicators.DAILY_INDICATORS.values)


def indicators_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicators, load the price feed, and return the incrementally updated indicators."""
    warehouse = create_scratch_warehouse(spark, data_dir, DIM_COMPANY, FACT_DAILY_STOCK)
    indicators.refresh_indicators(warehouse)
    load.load_facts(
        warehouse, PRICE_FEED, read_table(spark, data_dir, PRICE_FEED.landing)
    )
    return warehouse.read(indicators.DAILY_INDICATORS.values)


def _read_tables_as_dict(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    return dict(zip(tables, read_tables(spark, data_dir, *tables)))
