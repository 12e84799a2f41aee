"""Incremental indicator updates track price changes, match a full rebuild, and leave unaffected rows unchanged."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import frame, collect_rows, collect_sorted_rows, make_table_df
from tickmart.jobs import indicators, load
from tickmart.jobs.indicators import (
    DAILY_INDICATORS,
    rebuild_indicator_table,
    refresh_indicators,
    revise,
)
from tickmart.plans.star import price_series
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, PRICE, PRICE_FEED

INDICATOR_VALUES = DAILY_INDICATORS.values
DATE_KEYS = [
    int(f"{date(2023, 1, 1) + timedelta(offset):%Y%m%d}") for offset in range(800)
]
MISSING_DATE_KEY = 20231016


def make_price_lines(spark, *quotes):
    raw_lines = [f"{ticker},{day},1,1,1,{close},1,1,0" for ticker, day, close in quotes]
    return frame(spark, "line_id long, raw_line string", list(enumerate(raw_lines)))


def assert_matches_full_rebuild(warehouse):
    series_df = price_series(
        warehouse.read(FACT_DAILY_STOCK), warehouse.read(DIM_COMPANY)
    )
    assert collect_sorted_rows(
        warehouse.reopen().read(INDICATOR_VALUES)
    ) == collect_sorted_rows(DAILY_INDICATORS.compute(series_df))


@pytest.fixture
def stocked(spark, warehouse):
    """A warehouse with one ticker's daily closes and indicators from January 2023 to 10 March 2025, minus one day."""
    warehouse.append(
        DIM_COMPANY,
        make_table_df(
            spark,
            DIM_COMPANY,
            [{"ticker": ticker, "is_current": True} for ticker in "AB"],
        ),
    )
    closes = [
        {"company_key": 1, "date_key": day, "close_price": day % 37 + 1}
        for day in DATE_KEYS
        if day != MISSING_DATE_KEY
    ]
    warehouse.append(FACT_DAILY_STOCK, make_table_df(spark, FACT_DAILY_STOCK, closes))
    assert refresh_indicators(warehouse) == len(closes)
    return warehouse


def test_prices_and_indicators_commit_atomically(spark, warehouse, monkeypatch):
    warehouse.append(
        DIM_COMPANY,
        make_table_df(spark, DIM_COMPANY, [{"ticker": "A", "is_current": True}]),
    )
    assert refresh_indicators(warehouse) == 0
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(indicators, "revise", lambda *_: 1 / 0)
        load.load_facts(
            warehouse, PRICE_FEED, make_price_lines(spark, ("A", "2025-03-11", 9))
        )
    assert warehouse.reopen().folders(FACT_DAILY_STOCK) == []
    load.load_facts(
        warehouse, PRICE_FEED, make_price_lines(spark, ("A", "2025-03-11", 9))
    )
    assert collect_rows(warehouse.reopen().read(INDICATOR_VALUES)) == [
        ("A", 20250311, 9, None, None, None)
    ]


def test_random_inserts_updates_and_deletes_match_full_rebuild(spark, warehouse):
    def make_closes_df(closes):
        rows = [(*key, close and Decimal(close)) for key, close in closes.items()]
        return frame(spark, f"ticker string, date_key int, close_price {PRICE}", rows)

    rng = random.Random(0)
    history_lengths = [0, 1, 198, 199, 200, 201, 399, 400, 650, 650, 650, 650]
    tickers = [f"T{i}" for i in range(len(history_lengths))]
    stored = {
        (ticker, day): rng.randint(1, 999)
        for ticker, length in zip(tickers, history_lengths)
        for day in rng.sample(DATE_KEYS[:-9], length)
    }
    rebuild_indicator_table(warehouse, DAILY_INDICATORS, make_closes_df(stored))
    for overwrite, candidate_dates in (
        (True, DATE_KEYS),
        (False, DATE_KEYS),
        (True, DATE_KEYS[-20:]),
    ):
        keys = [
            (ticker, day)
            for ticker in tickers
            for day in rng.sample(candidate_dates, rng.choice([1, 2, 9]))
        ]
        changes = {
            key: rng.choice([None, 5000] if overwrite else [7000]) for key in keys
        }
        if overwrite:
            changes |= {key: None for key in [*stored, *keys] if key[0] == "T1"}
        revise(warehouse, DAILY_INDICATORS, make_closes_df(changes), overwrite)
        stored = {
            key: close
            for key, close in (
                stored | changes if overwrite else changes | stored
            ).items()
            if close
        }
        assert collect_sorted_rows(
            warehouse.read(INDICATOR_VALUES)
        ) == collect_sorted_rows(DAILY_INDICATORS.compute(make_closes_df(stored)))
    assert collect_sorted_rows(
        warehouse.read(DAILY_INDICATORS.state), "ticker", "explode(days)"
    ) == sorted(stored)
