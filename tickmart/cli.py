"""Run the jobs, reports and analyses of a stock-market warehouse on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.jobs import backlog, etl, extract, indicators, load, maintain, valuations
from tickmart.jobs import queries as job_queries
from tickmart.jobs.derived import DERIVED_TABLES
from tickmart.jobs.publish import publish, publish_changes
from tickmart.models import queries as model_queries
from tickmart.operators.recency import Stretch
from tickmart.plans import queries as plan_queries
from tickmart.plans import reports
from tickmart.plans.retrospect import Retrospect
from tickmart.schema import (
    API_PAYLOADS,
    CALENDAR_YEARS,
    COMPANY_CHANGES,
    COMPANY_FEED,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FEEDS,
    FACT_FINANCIALS,
    FACT_TABLES,
    FACT_VALUATION,
    LOAD_AUDIT_TABLES,
    PRICE_FEED,
    STAR_SCHEMA,
    SEED_ROWS,
    Table,
)
from tickmart.session import build_session
from tickmart.sources.database import SETTINGS_PREFIX, get_jdbc_config
from tickmart.sources.dataset import MissingTable, attach_tables, read_table
from tickmart.sources.deliveries import (
    DELIVERED_FEEDS,
    read_file_deliveries,
    read_landed_deliveries,
)
from tickmart.sources.feed_files import read_feed, read_universe
from tickmart.sources.month_index import get_price_segments, refresh_month_index
from tickmart.sources.records import FeedError
from tickmart.sources.warehouse import Warehouse, WriteConflict
from tickmart.streaming import averages, downloads, loads, prices
from tickmart.streaming import queries as stream_queries
from tickmart.streaming.landing import read_landing_stream, run_available_now

log = logging.getLogger("tickmart")

STREAMS = {
    "price_load": (loads.fact_load, PRICE_FEED.landing),
    "company_history": (loads.company_history, COMPANY_CHANGES),
    "payload_quotes": (downloads.payload_quotes, API_PAYLOADS),
    "statement_merge": (downloads.statement_merge, API_PAYLOADS),
    "latest_quotes": (prices.latest_quotes, PRICE_FEED.landing),
    "sector_caps": (prices.sector_caps, PRICE_FEED.landing),
    "feed_health": (prices.feed_health, PRICE_FEED.landing),
    "price_alerts": (prices.price_alerts, PRICE_FEED.landing),
    "moving_averages": (averages.moving_averages, PRICE_FEED.landing),
}

_COMPACTABLE_TABLES = (
    *STAR_SCHEMA,
    *LOAD_AUDIT_TABLES,
    *DERIVED_TABLES,
    averages.LIVE_AVERAGES,
    downloads.QUOTES,
    downloads.MERGED_STATEMENTS,
    downloads.BODIES_WITHOUT_QUOTES,
    prices.COUNTED_CAPS,
    prices.PRICE_ALERTS,
)

MAINTENANCE_TASKS = {
    "retry": lambda warehouse: [
        load.retry_rejected(warehouse, feed) for feed in FACT_FEEDS
    ],
    "rekey": maintain.rekey_facts,
    "history": maintain.repair_history,
    "valuations": valuations.refresh_valuations,
    "indicators": indicators.refresh_indicators,
    "index": refresh_month_index,
    "holidays": maintain.refresh_holidays,
    "compact": lambda warehouse: maintain.compact(warehouse, _COMPACTABLE_TABLES),
    "unused": lambda warehouse: print(*warehouse.unused_folders(), sep="\n"),
}

# The fact tables, under the names that the reports' parameters have for them.
_REPORT_FACTS = {
    "prices": FACT_DAILY_STOCK,
    "financials": FACT_FINANCIALS,
    "valuations": FACT_VALUATION,
}
_REPORT_OPTIONS = ("sector", "ticker", "limit")


class UsageError(Exception):
    """The command cannot be carried out as it was given."""


def get_public_functions(*modules) -> dict[str, Callable[..., DataFrame]]:
    """The functions that ``modules`` themselves define for others to call, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = get_public_functions(reports)
QUERIES = get_public_functions(plan_queries, job_queries, stream_queries, model_queries)


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace, must_exist: bool = True
) -> Warehouse:
    if must_exist and not Warehouse.exists(spark, args.warehouse):
        raise UsageError(f"There is no warehouse at {args.warehouse}.")
    return Warehouse(spark, args.warehouse, range(args.years[0], args.years[1] + 1))


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl()).parquet(path)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn downloaded payloads into feed files."""
    extract.build_feeds(
        _read_parquet(spark, args.payloads, API_PAYLOADS),
        read_universe(spark, args.universe) if args.universe else None,
        args.feeds,
        args.choices or ["all"],
        ticker=args.ticker,
        top=args.count,
        days=args.days if args.days > 0 else None,
        full_precision=args.full_precision,
    )


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the missing tables of a warehouse, or set the number of its ticker buckets."""
    warehouse = _open_warehouse(spark, args, must_exist=False)
    if args.buckets:
        warehouse.set_buckets(args.buckets)
    if args.attach:
        attach_tables(warehouse, args.attach, DIM_COMPANY, *FACT_TABLES)
    load.create_warehouse(
        warehouse,
        (
            _read_parquet(spark, args.starter_rows, SEED_ROWS)
            if args.starter_rows
            else None
        ),
    )


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the feed files and show the summary reports, or empty the warehouse."""
    warehouse = _open_warehouse(spark, args, must_exist=args.delete)
    if args.delete:
        maintain.reset(warehouse)
        return
    fact_feeds = FACT_FEEDS if args.valuations else etl.DAILY_FACT_FEEDS
    etl.run_etl(
        warehouse,
        args.feeds,
        args.load_date,
        fact_feeds,
        args.escaped_quotes,
        not args.single_line,
    )
    if args.indicators:
        indicators.refresh_indicators(warehouse)
    for name, report in etl.build_summary_reports(warehouse).items():
        print(name)
        report.show(100, truncate=False)


def _backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Catch up on many days of deliveries as if each had been loaded that night, and show the counts by day."""
    if args.deliveries:
        deliveries = read_file_deliveries(
            spark, args.deliveries, args.escaped_quotes, not args.single_line
        )
    else:
        deliveries = read_landed_deliveries(
            {
                feed: read_table(spark, args.landed, feed.landing)
                for feed in DELIVERED_FEEDS
            }
        )
    warehouse = _open_warehouse(spark, args, must_exist=args.reconcile)
    if args.reconcile:
        _write_or_show(backlog.reconcile(warehouse, deliveries), args)
        return
    load.create_warehouse(warehouse)
    load.load_calendar(warehouse)
    _write_or_show(
        backlog.load_backlog(warehouse, deliveries, args.until, args.days_per_step),
        args,
    )


def _change(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply change requests, or what a company feed changes, keeping the history."""
    warehouse = _open_warehouse(spark, args)
    if args.feeds:
        maintain.sync_companies(
            warehouse, read_feed(spark, args.feeds, COMPANY_FEED, args.escaped_quotes)
        )
    else:
        maintain.apply_company_changes(
            warehouse,
            _read_parquet(spark, args.changes, COMPANY_CHANGES),
            args.revise_history,
        )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a fact feed so that its lines replace stored values."""
    feed = next(feed for feed in FACT_FEEDS if feed.name == args.feed)
    maintain.merge_corrections(
        _open_warehouse(spark, args), feed, read_feed(spark, args.feeds, feed)
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry rejected lines, repair fact keys or history, refresh derived tables, compact, or list unused folders."""
    MAINTENANCE_TASKS[args.task](_open_warehouse(spark, args))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy tables to the database that the spark.tickmart.jdbc.* settings describe."""
    database = get_jdbc_config(spark)
    warehouse = _open_warehouse(spark, args)
    if database is None:
        raise UsageError(f"Set {SETTINGS_PREFIX}url to the database to publish to.")
    tables = [table for table in STAR_SCHEMA if table.name in args.tables]
    if args.changes:
        publish_changes(
            database, warehouse, [table for table in tables if table in FACT_TABLES]
        )
    else:
        publish(database, {table: warehouse.read(table) for table in tables})


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a landing folder."""
    job, table = STREAMS[args.name]
    writer = job(
        _open_warehouse(spark, args), read_landing_stream(spark, args.landing, table)
    )
    if args.every:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)


def _read_report_facts(
    warehouse: Warehouse, table: Table, args: argparse.Namespace
) -> DataFrame | list[Stretch]:
    """No more of a fact table than the report needs."""
    if (report := REPORTS[args.name]) is reports.recent_prices:
        return get_price_segments(warehouse, args.ticker)
    return (
        warehouse.read_newest(table)
        if reports.LATEST_DATE_ONLY_REPORTS.get(report) is table
        else warehouse.read(table)
    )


def _read_report_facts_as_of(
    warehouse: Warehouse, table: Table, args: argparse.Namespace, view: Retrospect
) -> DataFrame | list[Stretch]:
    """No more of a fact table than the report needs, up to the last day of a ``view`` and under its versions."""
    if (report := REPORTS[args.name]) is reports.recent_prices:
        return view.only(args.ticker).stretches(
            get_price_segments(warehouse, args.ticker), table
        )
    if reports.LATEST_DATE_ONLY_REPORTS.get(report) is table:
        return view.newest(warehouse.stretches(table), table)
    return view.history(warehouse.read_until(table, view.last_day), table)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show one of the standard reports on a warehouse, for today or an earlier day."""
    warehouse = _open_warehouse(spark, args)
    parameters = inspect.signature(REPORTS[args.name]).parameters
    options = {
        option: value
        for option in _REPORT_OPTIONS
        if (value := getattr(args, option)) is not None
    }
    if unknown := [option for option in options if option not in parameters]:
        raise UsageError(f"The report {args.name} has no option --{unknown[0]}.")
    view = Retrospect.of(warehouse.read(DIM_COMPANY), args.as_of)
    follows = args.follow_versions or args.as_of
    inputs = {
        name: (
            _read_report_facts_as_of(warehouse, table, args, view)
            if follows
            else _read_report_facts(warehouse, table, args)
        )
        for name, table in _REPORT_FACTS.items()
        if name in parameters
    }
    _write_or_show(
        REPORTS[args.name](**inputs, companies=view.companies, **options), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis, or try a job in scratch space, on a data set or a warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "-w", "--warehouse", required=True, help="the warehouse's root folder"
    )
    years = (CALENDAR_YEARS[0], CALENDAR_YEARS[-1])
    warehouse.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=years,
        help="the calendar's first and last year",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out", help="write the whole result as Parquet to this new folder"
    )
    output.add_argument(
        "--show", type=int, default=100, help="how many rows to print without --out"
    )

    parser = argparse.ArgumentParser(prog="tickmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__, **options
        )
        added.set_defaults(run=run)
        return added

    added = command(_extract)
    added.add_argument("--payloads", required=True, help="the downloads, as Parquet")
    added.add_argument(
        "--feeds", required=True, help="the folder to write the feeds to"
    )
    tickers = added.add_mutually_exclusive_group(required=True)
    tickers.add_argument("--universe", help="the CSV list of symbols")
    tickers.add_argument("-t", "--ticker", help="a single ticker, in place of the list")
    added.add_argument(
        "-n",
        "--count",
        type=int,
        default=0,
        help="only this many of the largest symbols",
    )
    added.add_argument(
        "-d",
        "--days",
        type=int,
        default=1,
        help="quotes to take from each download; 0 for all",
    )
    added.add_argument(
        "--full-precision",
        action="store_true",
        help="print numbers as the warehouse stores them",
    )
    for choice in extract.FEED_CHOICES:
        added.add_argument(
            f"--{choice}",
            dest="choices",
            action="append_const",
            const=choice,
            help=f"extract {choice}",
        )

    added = command(_create, warehouse)
    added.add_argument(
        "--starter-rows", help="first sectors, exchanges and companies, as Parquet"
    )
    added.add_argument(
        "--attach",
        metavar="DATA",
        help="start from the companies and facts of this data set",
    )
    added.add_argument(
        "--buckets",
        type=_positive,
        help="divide the tables that go by ticker into so many parts",
    )

    added = command(_etl, warehouse)
    source = added.add_mutually_exclusive_group(required=True)
    source.add_argument("--feeds", help="the folder with the feed files")
    source.add_argument(
        "--delete", action="store_true", help="empty the tables and end without loading"
    )
    added.add_argument(
        "--load-date",
        type=date.fromisoformat,
        help="when new companies take effect; today if absent",
    )
    added.add_argument(
        "--valuations", action="store_true", help="load the valuation feed too"
    )
    added.add_argument(
        "--escaped-quotes", action="store_true", help="read a doubled quote as a quote"
    )
    added.add_argument(
        "--single-line",
        action="store_true",
        help="end a record at every line end, even if quoted",
    )
    added.add_argument(
        "--indicators",
        action="store_true",
        help="keep averages and relative strength from now on",
    )

    added = command(_backlog, warehouse, output)
    source = added.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--deliveries",
        help="a folder of feed folders that are named after their day, as YYYY-MM-DD",
    )
    source.add_argument(
        "--landed",
        metavar="DATA",
        help="a data set with the landing tables of feeds and changes",
    )
    added.add_argument("--until", type=date.fromisoformat, help="the last day to load")
    added.add_argument(
        "--days-per-step", type=_positive, help="save progress after so many days"
    )
    added.add_argument(
        "--reconcile",
        action="store_true",
        help="load nothing; compare the deliveries with the log",
    )
    added.add_argument(
        "--escaped-quotes", action="store_true", help="read a doubled quote as a quote"
    )
    added.add_argument(
        "--single-line",
        action="store_true",
        help="end a record at every line end, even if quoted",
    )

    added = command(_change, warehouse)
    source = added.add_mutually_exclusive_group(required=True)
    source.add_argument("--changes", help="the change requests, as Parquet")
    source.add_argument(
        "--feeds", help="a folder whose company feed says what holds from today"
    )
    added.add_argument(
        "--escaped-quotes", action="store_true", help="read a doubled quote as a quote"
    )
    added.add_argument(
        "--revise-history",
        action="store_true",
        help="let late changes reach later versions",
    )

    added = command(_correct, warehouse)
    added.add_argument("--feeds", required=True, help="the folder with the feed files")
    added.add_argument(
        "--feed", choices=[feed.name for feed in FACT_FEEDS], default=PRICE_FEED.name
    )

    command(_maintain, warehouse).add_argument("task", choices=MAINTENANCE_TASKS)

    tables = [table.name for table in STAR_SCHEMA]
    added = command(_publish, warehouse)
    added.add_argument(
        "--tables", nargs="+", choices=tables, default=tables, metavar="TABLE"
    )
    added.add_argument(
        "--changes",
        action="store_true",
        help="enforce all constraints and expire changed companies",
    )

    added = command(_stream, warehouse)
    added.add_argument("name", choices=STREAMS)
    added.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    added.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; otherwise stop when caught up",
    )

    added = command(_report, warehouse, output)
    added.add_argument("name", choices=REPORTS)
    added.add_argument("--sector", help="only this sector")
    added.add_argument("--ticker", help="only this ticker")
    added.add_argument("--limit", type=int, help="the length of a top list")
    added.add_argument(
        "--follow-versions",
        action="store_true",
        help="count older facts for the current version",
    )
    added.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="show this day, with the companies as they were then",
    )

    listing = "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    added = command(
        _query,
        output,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    added.add_argument("name", choices=QUERIES, metavar="name")
    added.add_argument(
        "--data",
        required=True,
        help="a folder of <table>.parquet, or a warehouse's root",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Carry out one command, in ``spark`` or a session of its own, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = {
        name: value
        for name, _, value in (setting.partition("=") for setting in args.conf)
    }
    try:
        args.run(spark or build_session(settings=settings), args)
    except (FeedError, MissingTable, UsageError, WriteConflict) as error:
        log.error("%s", error)
        return 1
    return 0
