"""Tests for parsing API payloads. The response bodies are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json

from tests.support import collect_rows, make_table_df
from tickmart.schema import API_PAYLOADS
from tickmart.sources import payloads


def make_payloads_df(spark, endpoint, *bodies):
    raw_bodies = [
        json.dumps(body) if isinstance(body, dict) else body for body in bodies
    ]
    return make_table_df(
        spark,
        API_PAYLOADS,
        [{"ticker": "AAA", "endpoint": endpoint, "body": body} for body in raw_bodies],
    )


def test_daily_quotes_skips_header_blank_and_short_lines(spark):
    body = "\r\n\na,b,c,d,e,f\r\n\r\nshort,1,2,3\n 2026-01-02\t, 100 ,2,3,102\r\n"
    body += '"x,y",0,2,3,4,12.9\nlast,1,"2,3",4\nz,,,,'
    quotes_df = payloads.daily_quotes(
        make_payloads_df(spark, "daily", body, None, "only,a,header,of,five")
    )
    columns = ["position", "trade_date", "open_price", "volume", "daily_return"]
    assert collect_rows(quotes_df, *columns) == [
        (1, "2026-01-02", 100, 0, 0.02),
        (2, "x,y", 0, 12, 0),
        (3, "z", 0, 0, 0),
    ]


def test_days_limit_applies_in_payload_order(spark):
    body = "header\n2026-01-01,1,1,1,1\nshort\n2026-01-03,1,1,1,1\n2026-01-02,1,1,1,1"
    quotes_df = payloads.daily_quotes(make_payloads_df(spark, "daily", body), days=2)
    assert collect_rows(quotes_df, "trade_date") == [("2026-01-01",), ("2026-01-03",)]


def test_invalid_company_overviews_are_dropped(spark):
    valid_body = {
        "Symbol": "OTHER",
        "Name": "A, Inc.",
        "Exchange": "XX",
        "MarketCapitalization": 25e9,
    }
    valid_body["FullTimeEmployees"] = "7x"
    invalid_bodies = [
        None,
        "",
        "{}",
        {"Error Message": "no"},
        {"name": "wrong case"},
        '{"Name": "cut off',
    ]
    overviews_df = payloads.parse_company_overviews(
        make_payloads_df(
            spark, "overview", valid_body, {"Sector": None}, *invalid_bodies
        )
    )
    columns = [
        "ticker",
        "company_name",
        "sector",
        "`exchange`",
        "market_cap",
        "employees",
    ]
    assert collect_rows(overviews_df, *columns) == [
        ("AAA", "A, Inc.", "", "XX", 25 * 10**9, 7),
        ("AAA", "AAA", "", "", 0, 0),
    ]


def test_undated_reports_do_not_count_towards_limit(spark):
    reports = [
        {"fiscalDateEnding": f"q{i}", "totalRevenue": str(i)} for i in range(1, 7)
    ]
    reports[1]["fiscalDateEnding"] = ""
    bodies = [
        {"annualReports": reports},
        {"quarterlyReports": reports},
        {"quarterlyReports": [7, None, reports[5]]},
    ]
    statements_df = payloads.income_statements(
        make_payloads_df(spark, "income", *bodies)
    )
    expected = [(2, 1, 1), (2, 2, 3), (2, 3, 4), (2, 4, 5), (3, 1, 6)]
    assert collect_rows(statements_df, "payload_id", "position", "revenue") == expected


def test_numeric_fiscal_date_is_preserved_verbatim(spark):
    reports = '{"fiscalDateEnding": 2026.10, "totalRevenue": 1e3}, {"fiscalDateEnding":1e3}, {"fiscalDateEnding": null}'
    bodies = [
        f'{{"quarterlyReports": [{reports}]}}',
        '{"quarterlyReports": [7, {"\\u0066iscalDateEnding": -0.50}]}',
    ]
    for endpoint, parse in (
        ("income", payloads.income_statements),
        ("balance", payloads.balance_sheets),
    ):
        parsed_df = parse(make_payloads_df(spark, endpoint, *bodies))
        assert collect_rows(parsed_df, "fiscal_date") == [
            ("2026.10",),
            ("1e3",),
            ("-0.50",),
        ]


def test_cash_and_debt_fall_back_when_zero(spark):
    fallback_fields = {
        "fiscalDateEnding": "q",
        "cashAndShortTermInvestments": "7",
        "shortTermDebt": "2",
        "longTermDebt": 3,
    }
    reports = [
        fallback_fields
        | {
            "cashAndCashEquivalentsAtCarryingValue": "0",
            "shortLongTermDebtTotal": "None",
        },
        fallback_fields
        | {
            "cashAndCashEquivalentsAtCarryingValue": "-1",
            "shortLongTermDebtTotal": "9",
        },
    ]
    balance_sheets_df = payloads.balance_sheets(
        make_payloads_df(spark, "balance", {"quarterlyReports": reports})
    )
    assert collect_rows(balance_sheets_df, "cash", "total_debt") == [(7, 5), (-1, 9)]
