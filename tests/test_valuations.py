"""Incremental valuation refreshes track prices and statements, match a full rebuild and skip unaffected partitions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    frame,
    listed_partitions,
    collect_rows,
    collect_sorted_rows,
    make_table_df,
    unreadable,
)
from tickmart.jobs import load, valuations
from tickmart.jobs.valuations import DERIVED_VALUATIONS, refresh_valuations
from tickmart.plans.fundamentals import VALUATION_INPUT_COLUMNS, with_valuation_ratios
from tickmart.plans.star import get_market_cap_series, get_statement_series
from tickmart.schema import (
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FINANCIALS,
    FINANCIAL_FEED,
    PRICE_FEED,
)

QUARTER_END_KEYS = [
    10_000 * year + month_day
    for year in (2022, 2023, 2024)
    for month_day in (331, 630, 930, 1231)
]
DATE_KEYS = [
    10_000 * year + 100 * month + 15
    for year in (2022, 2023, 2024)
    for month in range(1, 13)
]
MISSING_DATE_KEY = 20230331


def format_date_key(date_key):
    return f"{date_key // 10_000}-{date_key // 100 % 100}-{date_key % 100}"


def make_price_lines(spark, *records):
    raw_lines = [
        f"{ticker},{format_date_key(date_key)},1,1,1,1,1,{market_cap},0"
        for ticker, date_key, market_cap in records
    ]
    return frame(spark, "line_id long, raw_line string", list(enumerate(raw_lines)))


def make_statement_lines(spark, *records):
    raw_lines = [
        f"{ticker},{format_date_key(date_key)},{revenue}" + ",1" * 16
        for ticker, date_key, revenue in records
    ]
    return frame(spark, "line_id long, raw_line string", list(enumerate(raw_lines)))


def price_to_sales(warehouse, date_key):
    return (
        warehouse.reopen()
        .read_days(DERIVED_VALUATIONS, [date_key])
        .filter("ticker = 'A'")
        .first()
        .price_to_sales
    )


def assert_matches_full_rebuild(warehouse):
    prices_df, financials_df, companies_df = map(
        warehouse.read, (FACT_DAILY_STOCK, FACT_FINANCIALS, DIM_COMPANY)
    )
    statements_df = get_statement_series(
        financials_df, companies_df, *VALUATION_INPUT_COLUMNS
    )
    expected_df = with_valuation_ratios(
        get_market_cap_series(prices_df, companies_df), statements_df
    )
    assert collect_sorted_rows(
        warehouse.reopen().read(DERIVED_VALUATIONS)
    ) == collect_sorted_rows(expected_df)


def rewritten_months(warehouse, folders_before):
    folders_after = warehouse.folders_by_partition(DERIVED_VALUATIONS)
    return sorted(
        month
        for month, folders in folders_before.items()
        if folders[0] not in folders_after[month]
    )


@pytest.fixture
def stocked(spark, warehouse):
    """A warehouse with valuations for one ticker: market cap 1,000 each month, revenue 25 in all quarters but one."""
    warehouse.append(
        DIM_COMPANY,
        make_table_df(
            spark,
            DIM_COMPANY,
            [{"ticker": ticker, "is_current": True} for ticker in "AB"],
        ),
    )
    market_caps = [
        {"company_key": 1, "date_key": date_key, "market_cap": 1000}
        for date_key in DATE_KEYS
    ]
    statements = [
        {"company_key": key, "date_key": date_key, "revenue": 25}
        for key in (1, 2)
        for date_key in QUARTER_END_KEYS
        if date_key != MISSING_DATE_KEY
    ]
    warehouse.append(
        FACT_DAILY_STOCK, make_table_df(spark, FACT_DAILY_STOCK, market_caps)
    )
    warehouse.append(FACT_FINANCIALS, make_table_df(spark, FACT_FINANCIALS, statements))
    assert refresh_valuations(warehouse) == len(DATE_KEYS)
    return warehouse


def test_late_statement_updates_next_four_quarters_without_reading_prices(
    spark, stocked, monkeypatch
):
    folders_before = stocked.folders_by_partition(DERIVED_VALUATIONS)
    late_statement_df = make_statement_lines(spark, ("A", MISSING_DATE_KEY, 125))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(valuations, "upsert", lambda *_: 1 / 0)
        load.load_facts(stocked, FINANCIAL_FEED, late_statement_df)
    assert price_to_sales(stocked, 20240315) is None
    assert MISSING_DATE_KEY // 100 not in stocked.reopen().folders_by_partition(
        FACT_FINANCIALS
    )

    with unreadable(stocked, stocked.folders(FACT_DAILY_STOCK)), listed_partitions(
        DERIVED_VALUATIONS
    ) as partitions:
        load.load_facts(stocked, FINANCIAL_FEED, late_statement_df)
    assert (min(partitions), max(partitions), price_to_sales(stocked, 20240315)) == (
        202303,
        202403,
        5,
    )
    assert rewritten_months(stocked, folders_before) == [
        date_key // 100
        for date_key in DATE_KEYS
        if MISSING_DATE_KEY < date_key < 20240331
    ]
    assert_matches_full_rebuild(stocked)


def test_ratio_columns_are_not_shuffled_before_write(
    spark, stocked, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if f"/{DERIVED_VALUATIONS.name}/" in path:
            writer._df.explain("formatted")
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    load.load_facts(stocked, PRICE_FEED, make_price_lines(spark, ("B", 20230615, 300)))
    load.load_facts(
        stocked,
        FINANCIAL_FEED,
        make_statement_lines(spark, ("A", MISSING_DATE_KEY, 125)),
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "price_to_sales" in columns
    ]
    assert_matches_full_rebuild(stocked)


def test_refresh_after_random_inserts_updates_and_deletes_matches_full_rebuild(
    spark, warehouse
):
    versions = [{"ticker": f"T{i // 2}", "is_current": i % 2 == 1} for i in range(12)]
    warehouse.append(DIM_COMPANY, make_table_df(spark, DIM_COMPANY, versions))
    assert refresh_valuations(warehouse) == 0
    rng = random.Random(0)

    def apply_random_changes(table, date_keys, measures, fraction):
        replaced_partitions = {date_key // 100 for date_key in rng.sample(date_keys, 2)}
        sampled_keys = [
            (company_key, date_key)
            for company_key in range(1, 13)
            for date_key in date_keys
            if rng.random() < fraction
        ]
        rows = [
            {table.key: fact_key, "company_key": company_key, "date_key": date_key}
            | {measure: rng.choice([None, 0, *range(1, 30)]) for measure in measures}
            for fact_key, (company_key, date_key) in enumerate(
                sampled_keys, warehouse.last_key(table) + 1
            )
        ]
        warehouse.replace(table, make_table_df(spark, table, rows), replaced_partitions)

    for fraction in (0.6, 0.05, 0.01):
        apply_random_changes(
            FACT_DAILY_STOCK,
            [*QUARTER_END_KEYS, *DATE_KEYS[::3]],
            ["market_cap"],
            fraction,
        )
        apply_random_changes(
            FACT_FINANCIALS, QUARTER_END_KEYS, VALUATION_INPUT_COLUMNS, fraction
        )
        refresh_valuations(warehouse)
        assert_matches_full_rebuild(warehouse)
