"""Data quality checks for downloaded payloads, pending feeds and stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import parse_feed_date, utc_date
from tickmart.functions.finance import STATEMENT_RATIOS, ratio_or_zero
from tickmart.functions.numbers import NULL_TEXT, parse_feed_numbers, is_feed_number
from tickmart.operators.joins import join_group_stats, skew_aware_join, union_all
from tickmart.operators.materialize import (
    materialize,
    materialize_measured,
    materialize_to_parquet,
)
from tickmart.operators.selection import top_per_key
from tickmart.operators.sizing import repartition_small_input
from tickmart.plans.star import get_current_keys
from tickmart.plans.validation import COMPANY_NUMERIC_DEFAULTS, is_unknown
from tickmart.schema import (
    CALENDAR_YEARS,
    COMPANY_FEED,
    DIM_COMPANY,
    FACT_GRAIN,
    PRICE_FEED,
    FactTable,
    Feed,
    Table,
)
from tickmart.sources.feed_files import parse_fields
from tickmart.sources.payloads import ENDPOINTS, QUOTE_PRICE_COLUMNS, is_valid_payload

# Maximum allowed difference between a reported ratio or return and its recomputed value.
TOLERANCE = "0.0001"


def refetch_list(payloads: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the tickers and endpoints in the universe that have no valid download, with their attempt counts."""
    endpoints = ", ".join(f"'{endpoint}'" for endpoint in ENDPOINTS)
    expected = universe.filter("symbol != ''").selectExpr(
        "symbol AS ticker",
        f"explode(array({endpoints})) AS endpoint",
        "true AS is_wanted",
    )
    attempts = (
        repartition_small_input(payloads, "payload_id")
        .withColumn("is_good", is_valid_payload())
        .drop("body")
    )
    return (
        union_all([expected, attempts])
        .groupBy("ticker", "endpoint")
        .agg(
            F.expr("count(payload_id) AS attempts"),
            F.expr("max(fetched_at) AS last_attempt"),
            F.expr("count_if(is_wanted) > 0 AND count_if(is_good) = 0 AS is_lacking"),
        )
        .filter("is_lacking")
        .drop("is_lacking")
    )


def payload_failures(payloads: DataFrame, retry_seconds: int = 300) -> DataFrame:
    """Count failed downloads per UTC day and endpoint, and those recovered by a retry within ``retry_seconds``.

    Time is bucketed into slots of ``retry_seconds``. Each failure is compared only with the last successful
    download in its own slot and the first in the next, which avoids a pairwise self-join of downloads.
    """
    retry_micros = retry_seconds * 1_000_000
    validated = repartition_small_input(payloads, "payload_id").withColumn(
        "is_good", is_valid_payload()
    )
    downloads = materialize(
        validated.withColumn("fetch_date", utc_date("fetched_at")).selectExpr(
            "ticker",
            "endpoint",
            "fetch_date",
            "is_good",
            "coalesce(body = '', true) AS has_no_body",
            "unix_micros(fetched_at) AS moment",
            f"floor(unix_seconds(fetched_at) / {retry_seconds}) AS slot",
        )
    )
    join_keys = ["ticker", "endpoint", "slot"]
    retries = (
        downloads.filter("is_good")
        .selectExpr(
            "ticker",
            "endpoint",
            "stack(2, slot, moment, NULL, slot - 1, NULL, moment) AS (slot, own, next)",
        )
        .groupBy(*join_keys)
        .agg(F.expr("max(own) AS last_own"), F.expr("min(next) AS first_next"))
    )
    failures = join_group_stats(
        downloads.filter("NOT is_good"), retries, join_keys, "left"
    )
    return (
        union_all([failures, downloads.filter("is_good")])
        .groupBy("fetch_date", "endpoint")
        .agg(
            F.expr("count(*) AS payloads"),
            F.expr("count_if(NOT is_good) AS failed"),
            F.expr("count_if(has_no_body) AS no_body"),
            F.expr(
                f"count_if(last_own > moment OR first_next <= moment + {retry_micros}) AS recovered"
            ),
        )
    )


def _find_early_duplicates(
    lines: DataFrame, keys: list[str], known_repeat: int | None
) -> DataFrame:
    """Return the second line of each key, considering only lines up to the known duplicate ``known_repeat``.

    The result includes the feed's first duplicate. An aggregate cannot find a key's second line, but it can
    find the last, and using that as an upper bound means only the start of the feed has to be sorted.
    """
    leading_lines = lines.filter(
        "false" if known_repeat is None else f"line_id <= {known_repeat}"
    )
    return top_per_key(leading_lines, keys, "line_id", 2).filter("position = 2")


def summarize_line_outcomes(
    validated_lines: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Summarize how a load would handle one feed's validated lines, as ``(status, lines, first_line_id)``.

    Valid lines get the status ``stored`` (already in the table), ``repeat`` (duplicates an earlier line) or ``loaded``.
    """
    valid_lines = validated_lines.filter("status IS NULL").select(
        *FACT_GRAIN, "line_id"
    )
    existing_keys = existing_keys.selectExpr(*FACT_GRAIN, "true AS is_stored")
    outcomes_sql = """stack(2,
        if(is_stored, 'stored', 'loaded'), if(is_stored, lines, 1), first_id,
        'repeat', if(is_stored, 0, lines - 1), last_id) AS (status, lines, first_line_id)"""
    accepted = (
        union_all([valid_lines, existing_keys])
        .groupBy(*FACT_GRAIN)
        .agg(
            F.expr("count(line_id) AS lines"),
            F.expr("min(line_id) AS first_id"),
            F.expr("max(line_id) AS last_id"),
            F.expr("max(is_stored) AS is_stored"),
        )
        .selectExpr(outcomes_sql)
        .filter("lines > 0")
    )
    rejected = validated_lines.filter("status IS NOT NULL").selectExpr(
        "status", "1L AS lines", "line_id AS first_line_id"
    )
    aggregations = [
        F.expr("sum(lines) AS lines"),
        F.expr("min(first_line_id) AS first_line_id"),
    ]
    status_counts, metrics = materialize_measured(
        rejected.union(accepted).groupBy("status").agg(*aggregations),
        known_repeat="min(if(status = 'repeat', first_line_id, NULL))",
    )
    duplicates = _find_early_duplicates(valid_lines, FACT_GRAIN, **metrics).join(
        existing_keys, FACT_GRAIN, "left_anti"
    )
    return (
        status_counts.union(duplicates.selectExpr("'repeat'", "0L", "line_id"))
        .groupBy("status")
        .agg(*aggregations)
    )


def _with_violation_bitmask(
    lines: DataFrame, feed: Feed, orphan_conditions: dict[str, str]
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Add the violation bitmask column ``broken``, and also return the ``(field, rule)`` for each bit.

    ``orphan_conditions`` maps each foreign key field to a SQL condition that is true when the key has no match.
    """
    numeric_types = {
        field: sql_type
        for field, sql_type in feed.target.spark_types().items()
        if field in feed.fields and sql_type != "string"
    }
    typed_lines = lines.withColumns(
        {
            f"{field}_value": value
            for field, value in parse_feed_numbers(numeric_types).items()
        }
    )
    typed_lines = typed_lines.withColumns(
        {
            f"{field}_is_number": F.expr(f"{field}_value IS NOT NULL")
            | is_feed_number(field, sql_type)
            for field, sql_type in numeric_types.items()
        }
    )
    checks = []
    for field in feed.fields:
        is_missing = (
            "coalesce(ticker, '') = ''" if field == "ticker" else f"{field} IS NULL"
        )
        rules = (
            {"foreign_key": orphan_conditions[field]}
            if field in orphan_conditions
            else {}
        )
        if field in DIM_COMPANY.length_limits:
            rules["too_long"] = f"length({field}) > {DIM_COMPANY.length_limits[field]}"
        if field in numeric_types:
            is_exempt = (
                is_unknown(field) if field in COMPANY_NUMERIC_DEFAULTS else "false"
            )
            rules["malformed"] = f"NOT ({field}_is_number OR {is_exempt})"
            rules["overflow"] = (
                f"{field}_is_number AND {field}_value IS NULL AND trim({field}) != '{NULL_TEXT}'"
            )
        checks.append((field, "missing", is_missing))
        checks += [
            (field, rule, f"NOT {is_missing} AND {condition}")
            for rule, condition in rules.items()
        ]
    bitmask_sql = " + ".join(
        f"if({condition}, {2**bit}L, 0L)"
        for bit, (_, _, condition) in enumerate(checks)
    )
    return typed_lines.withColumn("broken", F.expr(bitmask_sql)), [
        (field, rule) for field, rule, _ in checks
    ]


def _count_violations(
    lines: DataFrame, checks: list[tuple[str, str]], feed: Feed
) -> DataFrame:
    """Count lines per bitmask, then unpivot to one row per violated rule. Few distinct bitmasks occur in practice."""
    stack_args = ", ".join(
        f"'{field}', '{rule}', {2**bit}L" for bit, (field, rule) in enumerate(checks)
    )
    return (
        lines.groupBy("broken")
        .agg(F.expr("count(*) AS lines"), F.expr("min(line_id) AS line_id"))
        .selectExpr(
            "*",
            f"'{feed.name}' AS feed",
            f"stack({len(checks)}, {stack_args}) AS (column_name, rule, bit)",
        )
        .filter("broken & bit != 0")
        .drop("broken", "bit")
    )


def _count_duplicate_keys(dated_lines: DataFrame) -> DataFrame:
    """Count the price lines that duplicate an earlier line's ticker and day, and report the first duplicate."""
    keys = ["ticker", "day"]
    lines = dated_lines.filter("ticker != '' AND day IS NOT NULL").select(
        *keys, "line_id"
    )
    key_stats = lines.groupBy(*keys).agg(
        F.expr("count(*) - 1 AS repeats"), F.expr("max(line_id) AS last_id")
    )
    duplicate_count, known_repeat = (
        key_stats.filter("repeats > 0")
        .selectExpr("coalesce(sum(repeats), 0)", "min(last_id)")
        .first()
    )
    summary = _find_early_duplicates(lines, keys, known_repeat).selectExpr(
        f"'{PRICE_FEED.name}' AS feed",
        "'trade_date' AS column_name",
        "'duplicate_key' AS rule",
        f"{duplicate_count}L AS lines",
        "min(line_id) AS line_id",
    )
    return summary.filter("lines > 0")


def constraint_violations(
    company_lines: DataFrame,
    price_lines: DataFrame,
    companies: DataFrame,
    years: range = CALENDAR_YEARS,
) -> DataFrame:
    """Count the lines that would violate a schema constraint, per feed, column and rule.

    Unlike a load, which stops at a line's first error, this validates every field independently.
    """
    dated_lines = parse_fields(
        repartition_small_input(price_lines, "line_id"), PRICE_FEED
    ).withColumn("day", parse_feed_date("trade_date", years))
    keyed_lines = skew_aware_join(
        dated_lines, get_current_keys(companies), ["ticker"], "line_id"
    )
    flagged_lines, checks = _with_violation_bitmask(
        keyed_lines,
        PRICE_FEED,
        {"ticker": "company_key IS NULL", "trade_date": "day IS NULL"},
    )
    parsed_lines = materialize_to_parquet(
        flagged_lines.select("line_id", "ticker", "day", "broken")
    )
    violations = [
        _count_violations(
            *_with_violation_bitmask(
                parse_fields(company_lines, COMPANY_FEED), COMPANY_FEED, {}
            ),
            COMPANY_FEED,
        ),
        _count_violations(parsed_lines, checks, PRICE_FEED),
        _count_duplicate_keys(parsed_lines),
    ]
    return (
        union_all(violations)
        .groupBy("feed", "column_name", "rule")
        .agg(
            F.expr("sum(lines) AS violations"), F.expr("min(line_id) AS first_line_id")
        )
    )


def table_violations(
    df: DataFrame, table: Table, companies: DataFrame, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Count the rows that violate each constraint of a stored table. Every count should be 0.

    Parquet does not enforce constraints. Loads do, but attached data has not gone through a load.
    """
    row_checks = {
        ("not_null", column): f"{column} IS NULL"
        for column in (table.key, *table.required)
    }
    row_checks |= {
        ("length", column): f"length({column}) > {limit}"
        for column, limit in table.length_limits.items()
    }
    unique_constraints = {"primary_key": [table.key]}
    checked_df = df
    if isinstance(table, FactTable):
        unique_constraints["unique"] = FACT_GRAIN
        company_keys = companies.selectExpr(
            "company_key", "true AS is_known"
        ).distinct()
        checked_df = skew_aware_join(df, company_keys, ["company_key"], table.key)
        is_invalid_date = "try_to_date(string(date_key), 'yyyyMMdd') IS NULL"
        row_checks["foreign_key", "company_key"] = "is_known IS NULL"
        row_checks["foreign_key", "date_key"] = (
            f"date_key div 10000 NOT BETWEEN {years[0]} AND {years[-1]} OR {is_invalid_date}"
        )
    stack_args = ", ".join(
        f"'{rule}', '{column}', count_if({condition})"
        for (rule, column), condition in row_checks.items()
    )
    uniqueness_violations = [
        df.groupBy(*columns)
        .count()
        .selectExpr(
            f"'{rule}' AS rule",
            f"'{', '.join(columns)}' AS columns",
            "nvl(sum(count - 1), 0) AS violations",
        )
        for rule, columns in unique_constraints.items()
    ]
    row_violations = checked_df.selectExpr(
        f"stack({len(row_checks)}, {stack_args}) AS (rule, columns, violations)"
    )
    return union_all([row_violations, *uniqueness_violations]).selectExpr(
        f"'{table.name}' AS table_name", "*"
    )


def price_issues(prices: DataFrame) -> DataFrame:
    """Return one row per completeness or consistency issue in each stored price row."""
    has_prices = " AND ".join(f"{price} > 0" for price in QUOTE_PRICE_COLUMNS)
    # Multiply by the opening price instead of dividing, to keep the comparison exact.
    return_error = "abs(daily_return * open_price - (close_price - open_price))"
    issue_conditions = {
        "missing_price": f"({has_prices}) IS NOT TRUE",
        "missing_volume": "(volume > 0) IS NOT TRUE",
        "missing_cap": "(market_cap > 0) IS NOT TRUE",
        "bad_range": f"""{has_prices}
            AND (low_price > least(open_price, close_price) OR high_price < greatest(open_price, close_price))""",
        "bad_return": f"{has_prices} AND (daily_return IS NULL OR {return_error} > {TOLERANCE} * open_price)",
    }
    issues_sql = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    exploded_df = prices.selectExpr(
        "stock_fact_key", f"explode(array({issues_sql})) AS issue", *FACT_GRAIN
    )
    return exploded_df.filter("issue IS NOT NULL")


def find_ratio_mismatches(financials: DataFrame) -> DataFrame:
    """Return the reported ratios that are missing or differ from the value recomputed from the row's amounts."""
    ratio_structs = ", ".join(
        f"struct('{ratio}' AS ratio, {ratio} AS stated, {numerator} AS dividend, {denominator} AS divisor)"
        for ratio, (numerator, denominator) in STATEMENT_RATIOS.items()
    )
    is_mismatch = f"if(divisor > 0, abs(stated * divisor - dividend) > {TOLERANCE} * divisor, abs(stated) > {TOLERANCE})"
    return (
        financials.selectExpr("financial_key", f"inline(array({ratio_structs}))")
        .filter(
            f"dividend IS NOT NULL AND divisor IS NOT NULL AND (stated IS NULL OR {is_mismatch})"
        )
        .select(
            "financial_key",
            "ratio",
            "stated",
            ratio_or_zero("dividend", "divisor").alias("computed"),
        )
    )
