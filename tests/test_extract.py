"""Test the extract job's feed selection and options, using synthetic API payloads."""

from __future__ import annotations

import json
import logging
import random

import pytest

from tests.awkward import write_dataset
from tests.support import collect_rows, make_table_df, read_exported_lines
from tickmart.jobs.extract import build_feeds
from tickmart.jobs.queries import payloads_to_sector_report
from tickmart.schema import (
    API_PAYLOADS,
    COMPANY_FEED,
    FINANCIAL_FEED,
    PRICE_FEED,
    TICKER_UNIVERSE,
)
from tickmart.sources.records import FeedError

QUARTER = {"fiscalDateEnding": "2025-12-31"}
BODIES = {
    "overview": json.dumps(
        {
            "Name": "Made, Up",
            "Sector": "S",
            "Country": "C",
            "MarketCapitalization": "2000000000",
        }
    ),
    "daily": "header\n2026-01-05,100,103.25,99.35,99.6,7\n2026-01-02,1,1,1,1,1",
    "income": json.dumps(
        {"quarterlyReports": [QUARTER | {"totalRevenue": 200, "netIncome": 25}]}
    ),
    "balance": json.dumps({"quarterlyReports": [QUARTER | {"totalAssets": "50"}]}),
}


@pytest.fixture
def extract(spark, tmp_path):
    payloads = [
        {"ticker": ticker, "endpoint": endpoint, "body": body}
        for ticker in ("SMALL", "BIG", "UNLISTED")
        for endpoint, valid_body in BODIES.items()
        for body in ("<html>", valid_body)
    ]
    symbols = [
        {"symbol": "SMALL", "market_cap": "2.5 est"},
        {"symbol": "BIG", "market_cap": "1e3"},
        {"symbol": ""},
    ]
    payloads_df = make_table_df(spark, API_PAYLOADS, payloads)
    universe_df = make_table_df(spark, TICKER_UNIVERSE, symbols)

    def run_extract(*choices, **options):
        exports = build_feeds(
            payloads_df, universe_df, str(tmp_path), choices, **options
        )
        return {
            name: read_exported_lines(export.path) for name, export in exports.items()
        }

    return run_extract


def test_default_extract_writes_four_feeds_in_download_order(extract, caplog):
    caplog.set_level(logging.INFO, "tickmart")
    company = '"Made, Up",S,,Unknown,Unknown,C,0,Mid Cap'
    quote = "2026-01-05,100.0,103.2,99.3,99.6,7,2000000000,-0.0"
    statement = (
        "2025-12-31,200.0,0.0,0.0,25.0,0,0.0,50.0,0.0,0.0,0.0,0,0,0.0,0.0,0.1,0.5,0.5"
    )
    assert extract("all") == {
        "tickers.csv": ["Rank,Symbol,MarketCap", "1,BIG,1000", "2,SMALL,2"],
        "companies.csv": [COMPANY_FEED.header, f"SMALL,{company}", f"BIG,{company}"],
        "stock_data.csv": [PRICE_FEED.header, f"SMALL,{quote}", f"BIG,{quote}"],
        "financials.csv": [
            FINANCIAL_FEED.header,
            f"SMALL,{statement}",
            f"BIG,{statement}",
        ],
    }
    assert "1 market caps are no number" in caplog.text
    assert "2 of these statements found a balance sheet" in caplog.text


def test_top_days_and_full_precision_options(extract):
    feeds = extract("stocks", top=1, days=2, full_precision=True)
    assert set(feeds) == {"tickers.csv", "stock_data.csv"}
    assert len(feeds["tickers.csv"]) == 3
    assert feeds["stock_data.csv"][1:] == [
        "BIG,2026-01-05,100.00,103.25,99.35,99.60,7,2000000000,-0.004000",
        "BIG,2026-01-02,1.00,1.00,1.00,1.00,1,2000000000,0.000000",
    ]


def test_explicit_ticker_bypasses_universe_and_income_only_ignores_balance_sheets(
    extract,
):
    expected_line = "UNLISTED,2025-12-31,200.0,0.0,0.0,25.0,0,0.0,0.0,0.0,0.0,0.0,0,0,0.0,0.0,0.1,0.0,0.0"
    assert extract("income", ticker="UNLISTED") == {
        "financials.csv": [FINANCIAL_FEED.header, expected_line]
    }


def test_balance_only_extract_writes_no_feeds(extract):
    assert extract("balance", ticker="BIG") == {}


def test_empty_feed_or_unknown_choice_raises(extract):
    with pytest.raises(FeedError, match="companies.csv would be empty"):
        extract("companies", ticker="NEVER")
    with pytest.raises(ValueError, match="Unknown choice"):
        extract("bonds")


def test_column_overflow_is_checked_after_export_rounding(spark, tmp_path):
    closes = {"FITS": "100.94", "ROUNDS_UP": "100.96"}
    overview = '{"Sector": "Toys", "MarketCapitalization": "2000000000000"}'
    payloads = [
        {"ticker": ticker, "endpoint": endpoint, "body": body}
        for ticker, close in closes.items()
        for endpoint, body in {
            "overview": overview,
            "daily": f"header\n2026-01-05,1,1,1,{close},1\n",
            "income": '{"quarterlyReports": [{"fiscalDateEnding": "2025-12-31"}]}',
        }.items()
    ]
    tables = {
        API_PAYLOADS: payloads,
        TICKER_UNIVERSE: [{"symbol": ticker} for ticker in closes],
    }
    assert collect_rows(
        payloads_to_sector_report(spark, write_dataset(tmp_path, tables))
    ) == [("Toys", 1, 2.0)]


def test_prices_are_written_in_download_order_across_files(cluster_like, tmp_path):
    payload_ids = random.Random(0).sample(range(40), 40)
    bodies = {
        payload_id: f"header\n2026-01-05,1,1,1,1,{2 * payload_id}\n2026-01-02,1,1,1,1,{2 * payload_id + 1}"
        for payload_id in payload_ids
    }
    payloads = [
        {"payload_id": payload_id, "ticker": "A", "endpoint": "daily", "body": body}
        for payload_id, body in bodies.items()
    ]
    payloads_df = make_table_df(cluster_like, API_PAYLOADS, payloads)
    [export] = build_feeds(
        payloads_df, None, str(tmp_path), ["stocks"], ticker="A", days=None
    ).values()
    assert [
        int(line.split(",")[6]) for line in read_exported_lines(export.path)[1:]
    ] == list(range(80))
