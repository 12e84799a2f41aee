"""Parse raw responses from the market-data service into typed rows.

A payload is ``(payload_id, ticker, endpoint, body)``. Failed downloads, such as empty, truncated or
error bodies, produce no rows. All transformations are shuffle-free and also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.functions.finance import open_to_close_return
from tickmart.functions.numbers import parse_lenient_double, parse_lenient_long
from tickmart.functions.text import parse_json_object, split_fields, trim_field

ENDPOINTS = ("overview", "daily", "income", "balance")
DEFAULT_QUARTERS = 4

# Mappings from output column name to the service's JSON key.
_OVERVIEW_KEYS = {
    "company_name": "Name",
    "sector": "Sector",
    "industry": "Industry",
    "exchange": "Exchange",
    "country": "Country",
    "market_cap": "MarketCapitalization",
    "employees": "FullTimeEmployees",
}
_INCOME_KEYS = {
    "revenue": "totalRevenue",
    "gross_profit": "grossProfit",
    "operating_income": "operatingIncome",
    "net_income": "netIncome",
    "ebitda": "ebitda",
}
_BALANCE_KEYS = {
    "total_assets": "totalAssets",
    "total_liabilities": "totalLiabilities",
    "cash": "cashAndCashEquivalentsAtCarryingValue",
    "cash_and_investments": "cashAndShortTermInvestments",
    "total_debt": "shortLongTermDebtTotal",
    "short_term_debt": "shortTermDebt",
    "long_term_debt": "longTermDebt",
}
_REPORTS_KEY = "quarterlyReports"
_DATE_KEY = "fiscalDateEnding"
# A date given as an unquoted number must keep its original text, even if its key uses Unicode escapes.
_MAY_HAVE_BARE_DATE = (
    rf"""body RLIKE r'"{_DATE_KEY}"\s*:\s*[-\d]' OR contains(body, r'\u00')"""
)

QUOTE_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

# A daily body is CSV. Its header is the first non-blank line, and a quote line is any later
# line with at least four unquoted commas.
_HEADER_PATTERN = r"\A(?:\n|\r[^\n]*+)*+[^\n]*+"
_QUOTE_LINE_PATTERN = r'\n(?!\r)((?:(?:[^",\n]++|"[^"\n]*+")*+,){4}[^\n]*+)'
_BODY_WITHOUT_HEADER_SQL = f"regexp_replace(body, r'{_HEADER_PATTERN}', '')"


def _build_string_schema(keys: Iterable[str]) -> str:
    return ", ".join(f"`{key}` string" for key in keys)


def _parse_valid_overviews() -> Column:
    """Return an array containing the parsed body, or an empty array if it has none of the expected keys."""
    overview = parse_json_object("body", _build_string_schema(_OVERVIEW_KEYS.values()))
    return F.filter(
        F.array(overview),
        lambda parsed: F.to_json(parsed, {"ignoreNullFields": "true"}) != "{}",
    )


def _parse_dated_reports(keys: Iterable[str] = ()) -> Column:
    """Parse the quarterly reports that have a fiscal date, preserving their order in the body."""
    report_schema = f"struct<{_build_string_schema([_DATE_KEY, *keys])}>"
    reports = parse_json_object(
        "body", f"{_REPORTS_KEY} array<{report_schema}>", _MAY_HAVE_BARE_DATE
    )[_REPORTS_KEY]
    # A single non-object element makes the typed array null, so fall back to parsing each element separately.
    elements = parse_json_object(
        "body", f"{_REPORTS_KEY} array<string>", _MAY_HAVE_BARE_DATE
    )[_REPORTS_KEY]
    fallback_reports = F.transform(
        elements, lambda element: F.from_json(element, report_schema)
    )
    return F.filter(
        F.coalesce(reports, fallback_reports), lambda parsed: parsed[_DATE_KEY] != ""
    )


def has_quote_line() -> Column:
    """Return whether a daily body contains at least one quote line."""
    return F.expr(
        f"coalesce({_BODY_WITHOUT_HEADER_SQL} RLIKE r'{_QUOTE_LINE_PATTERN}', false)"
    )


def is_valid_payload() -> Column:
    """Return whether a body contains any of the data expected from its endpoint."""
    is_valid = (
        F.when(F.expr("endpoint = 'daily'"), has_quote_line())
        .when(F.expr("endpoint = 'overview'"), F.size(_parse_valid_overviews()) > 0)
        .when(
            F.expr("endpoint IN ('income', 'balance')"),
            F.size(_parse_dated_reports()) > 0,
        )
    )
    return F.coalesce(is_valid, F.lit(False))


def parse_company_overviews(payloads: DataFrame) -> DataFrame:
    """Return one row per valid overview. Missing text defaults to an empty string, and a missing name to the ticker."""
    parsed = payloads.filter("endpoint = 'overview'").select(
        "payload_id", "ticker", F.inline(_parse_valid_overviews())
    )
    overviews = parsed.selectExpr(
        "payload_id",
        "ticker",
        *[
            f"coalesce(`{key}`, '') AS `{column}`"
            for column, key in _OVERVIEW_KEYS.items()
        ],
    )
    return overviews.withColumns(
        {
            "company_name": F.expr("if(company_name = '', ticker, company_name)"),
            "market_cap": parse_lenient_long("market_cap"),
            "employees": parse_lenient_long("employees"),
        }
    )


def daily_quotes(
    payloads: DataFrame, days: int | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Return one row per quote line, numbered by ``position`` in body order and limited to the first ``days`` if given.

    ``trade_date`` is an unvalidated string. ``keep`` lists additional payload columns to pass through.
    """
    lines_sql = (
        f"regexp_extract_all({_BODY_WITHOUT_HEADER_SQL}, r'{_QUOTE_LINE_PATTERN}')"
    )
    if days is not None:
        lines_sql = f"slice({lines_sql}, 1, {max(days, 0)})"
    quotes = (
        payloads.filter("endpoint = 'daily'")
        .selectExpr(
            "payload_id", "ticker", *keep, f"posexplode({lines_sql}) AS (place, line)"
        )
        .withColumn("fields", split_fields("line"))
        .selectExpr("payload_id", "place + 1 AS position", "ticker", *keep, "fields")
        .withColumns(
            {
                "trade_date": trim_field("fields[0]"),
                **{
                    column: parse_lenient_double(f"fields[{i}]")
                    for i, column in enumerate(QUOTE_PRICE_COLUMNS, start=1)
                },
                "volume": parse_lenient_long("get(fields, 5)"),
            }
        )
    )
    return quotes.drop("fields").withColumn("daily_return", open_to_close_return())


def _explode_reports(
    payloads: DataFrame, endpoint: str, keys: dict[str, str], quarters: int
) -> DataFrame:
    first_reports = F.slice(_parse_dated_reports(keys.values()), 1, quarters)
    return (
        payloads.filter(f"endpoint = '{endpoint}'")
        .select(
            "payload_id", "ticker", F.posexplode(first_reports).alias("place", "report")
        )
        .selectExpr(
            "payload_id",
            "place + 1 AS position",
            "ticker",
            f"report.{_DATE_KEY} AS fiscal_date",
            "report",
        )
        .withColumns(
            {
                column: parse_lenient_double(f"report.{key}")
                for column, key in keys.items()
            }
        )
        .drop("report")
    )


def income_statements(
    payloads: DataFrame, quarters: int = DEFAULT_QUARTERS
) -> DataFrame:
    """Return the first ``quarters`` dated reports of each income body, numbered by ``position`` in body order."""
    return _explode_reports(payloads, "income", _INCOME_KEYS, quarters)


def balance_sheets(payloads: DataFrame, quarters: int = DEFAULT_QUARTERS) -> DataFrame:
    """Return the first ``quarters`` dated reports of each balance body, numbered by ``position`` in body order.

    Companies report cash and debt under different keys, so a value of 0 falls back to the alternative keys.
    """
    return _explode_reports(payloads, "balance", _BALANCE_KEYS, quarters).selectExpr(
        "payload_id",
        "position",
        "ticker",
        "fiscal_date",
        "total_assets",
        "total_liabilities",
        "if(cash = 0, cash_and_investments, cash) AS cash",
        "if(total_debt = 0, short_term_debt + long_term_debt, total_debt) AS total_debt",
    )
