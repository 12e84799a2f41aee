"""Definitions of the landing tables, the star schema and the feed files."""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

# Default calendar range, which jobs can override. Feed dates must fall within it.
CALENDAR_YEARS = range(2020, 2027)

# Placeholder that data providers use for an unknown company attribute.
UNKNOWN = "Unknown"

FACT_GRAIN = ["date_key", "company_key"]

# Holds each row's delivery date when several days are loaded in one batch.
DELIVERY_DATE_COLUMN = "delivered_on"

PRICE = "decimal(12,2)"
MONEY = "decimal(18,2)"
RATIO = "decimal(8,4)"

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")
_DECIMAL_PATTERN = re.compile(r"decimal\(\d+,(\d+)\)")


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column, its integer SQL expression and the sort order within partitions.

    In the expression, ``{buckets}`` is a placeholder for the warehouse's number of ticker buckets.
    """

    column: str
    sql: str
    order: tuple[str, ...]


BY_MONTH = Partitioning("period", "date_key div 100", ("date_key",))
BY_TICKER_HASH = Partitioning(
    "bucket", "pmod(xxhash64(ticker), {buckets})", ("ticker",)
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns and SQL types.

    ``varchar(n)`` columns are stored as strings; the limit is enforced at load time. If ``numbered``,
    the first column is a surrogate key. ``divided`` is the partition spec, if the table is partitioned.
    ``lineage`` columns are internal to the warehouse and record each row's source. The first
    column and the ``required`` columns are non-nullable.
    """

    name: str
    types: dict[str, str]
    numbered: bool = False
    divided: Partitioning | None = None
    lineage: dict[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def length_limits(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column, in code points."""
        matches = {
            column: _VARCHAR_PATTERN.fullmatch(sql_type)
            for column, sql_type in self.types.items()
        }
        return {column: int(match[1]) for column, match in matches.items() if match}

    def scale(self, column: str) -> int:
        """Return the number of decimal places of a numeric column."""
        match = _DECIMAL_PATTERN.fullmatch(self.types[column])
        return int(match[1]) if match else 0

    def spark_types(self, with_lineage: bool = False) -> dict[str, str]:
        types = {**self.types, **self.lineage} if with_lineage else self.types
        return {
            column: _VARCHAR_PATTERN.sub("string", sql_type)
            for column, sql_type in types.items()
        }

    def ddl(self, with_lineage: bool = False) -> str:
        return ", ".join(
            f"{column} {sql_type}"
            for column, sql_type in self.spark_types(with_lineage).items()
        )


class FactTable(Table):
    """A fact table with a grain of one row per company version and day."""

    def __init__(self, name: str, key: str, measures: dict[str, str]):
        types = {key: "bigint", "date_key": "int", "company_key": "bigint", **measures}
        lineage = {"line_id": "bigint", DELIVERY_DATE_COLUMN: "date"}
        # With this sort order, Parquet's page index lets single-company lookups skip most of each day's data.
        partitioning = replace(BY_MONTH, order=tuple(FACT_GRAIN))
        super().__init__(
            name,
            types,
            numbered=True,
            divided=partitioning,
            lineage=lineage,
            required=tuple(FACT_GRAIN),
        )

    @property
    def measures(self) -> list[str]:
        return self.columns[3:]


# Star schema tables.

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "varchar(15)",
        "week": "int",
        "day_of_week": "varchar(10)",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "legacy_fiscal_quarter": "int",
    },
    required=("full_date",),
)

DIM_COMPANY = Table(
    "dim_company",
    {
        "company_key": "bigint",
        "ticker": "varchar(10)",
        "company_name": "varchar(100)",
        "sector": "varchar(50)",
        "industry": "varchar(100)",
        "ceo": "varchar(100)",
        "founded": "int",
        "headquarters": "varchar(100)",
        "employees": "int",
        "market_cap_tier": "varchar(20)",
        "effective_date": "date",
        "expiry_date": "date",
        "is_current": "boolean",
    },
    numbered=True,
    divided=BY_TICKER_HASH,
    lineage={"base_key": "bigint", "change_id": "bigint"},
    required=("ticker", "effective_date", "is_current"),
)

DIM_SECTOR = Table(
    "dim_sector",
    {
        "sector_key": "bigint",
        "sector_name": "varchar(50)",
        "sector_description": "varchar(200)",
    },
    numbered=True,
)

DIM_EXCHANGE = Table(
    "dim_exchange",
    {
        "exchange_key": "bigint",
        "exchange_code": "varchar(10)",
        "exchange_name": "varchar(50)",
        "country": "varchar(50)",
        "time_zone": "varchar(50)",
    },
    numbered=True,
)

DIM_METRIC_TYPE = Table(
    "dim_metric_type",
    {
        "metric_type_key": "bigint",
        "metric_code": "varchar(30)",
        "metric_name": "varchar(100)",
        "metric_category": "varchar(50)",
        "unit": "varchar(20)",
    },
    numbered=True,
)

FACT_DAILY_STOCK = FactTable(
    "fact_daily_stock",
    "stock_fact_key",
    {
        "open_price": PRICE,
        "high_price": PRICE,
        "low_price": PRICE,
        "close_price": PRICE,
        "volume": "bigint",
        "market_cap": MONEY,
        "daily_return": "decimal(8,6)",
    },
)

FACT_FINANCIALS = FactTable(
    "fact_financials",
    "financial_key",
    {
        "revenue": MONEY,
        "gross_profit": MONEY,
        "operating_income": MONEY,
        "net_income": MONEY,
        "eps": "decimal(10,4)",
        "ebitda": MONEY,
        "total_assets": MONEY,
        "total_liabilities": MONEY,
        "cash_and_equivalents": MONEY,
        "total_debt": MONEY,
        "free_cash_flow": MONEY,
        "rnd_expense": MONEY,
        "gross_margin": RATIO,
        "operating_margin": RATIO,
        "net_margin": RATIO,
        "roe": RATIO,
        "roa": RATIO,
    },
)

FACT_VALUATION = FactTable(
    "fact_valuation",
    "valuation_key",
    {
        "pe_ratio": "decimal(10,2)",
        "forward_pe": "decimal(10,2)",
        "peg_ratio": "decimal(10,4)",
        "price_to_sales": "decimal(10,2)",
        "price_to_book": "decimal(10,2)",
        "ev_to_ebitda": "decimal(10,2)",
        "ev_to_revenue": "decimal(10,2)",
        "dividend_yield": "decimal(8,4)",
        "beta": "decimal(6,4)",
        "short_ratio": "decimal(8,2)",
    },
)

FACT_TABLES = (FACT_DAILY_STOCK, FACT_FINANCIALS, FACT_VALUATION)
STAR_SCHEMA = (
    DIM_DATE,
    DIM_COMPANY,
    DIM_SECTOR,
    DIM_EXCHANGE,
    DIM_METRIC_TYPE,
    *FACT_TABLES,
)

# Load audit tables.

# Line numbers restart with each delivery, so a delivery number is stored as well.
REJECTED_LINES = Table(
    "rejected_lines",
    {
        "delivery": "bigint",
        "feed": "string",
        "line_id": "bigint",
        "status": "string",
        "raw_line": "string",
    },
    numbered=True,
)

_CHANGE_COLUMNS = {
    "ticker": "string",
    "field_name": "string",
    "new_value": "string",
    "changed_on": "date",
}
APPLIED_CHANGES = Table(
    "applied_changes", {"change_id": "bigint", **_CHANGE_COLUMNS, "base_key": "bigint"}
)
REJECTED_CHANGES = Table(
    "rejected_changes", {"change_id": "bigint", **_CHANGE_COLUMNS, "status": "string"}
)

DELIVERY_LOG = Table(
    "delivery_log",
    {
        DELIVERY_DATE_COLUMN: "date",
        "feed": "string",
        **dict.fromkeys(["lines", "loaded", "errors", "skipped"], "bigint"),
    },
    lineage={"checksum": "decimal(38,0)"},
)

LOAD_AUDIT_TABLES = (REJECTED_LINES, APPLIED_CHANGES, REJECTED_CHANGES, DELIVERY_LOG)

# Landing tables: raw downloads and feeds. The first column of each records the input order.

TICKER_UNIVERSE = Table(
    "ticker_universe",
    {
        "line_id": "bigint",
        **dict.fromkeys(
            ["symbol", "company_name", "sector", "price", "market_cap"], "string"
        ),
    },
)

API_PAYLOADS = Table(
    "api_payloads",
    {
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "ticker": "string",
        "endpoint": "string",
        "body": "string",
    },
)

SEED_ROWS = Table(
    "starter_rows",
    {
        "entry_id": "bigint",
        **dict.fromkeys(
            ["dimension_name", "code", "title", "country", "time_zone"], "string"
        ),
    },
)

COMPANY_CHANGES = Table(
    "company_changes",
    {"change_id": "bigint", "received_at": "timestamp", **_CHANGE_COLUMNS},
)

_INGESTION_COLUMNS = {"line_id": "bigint", "received_at": "timestamp"}
_RAW_LINE_COLUMNS = {**_INGESTION_COLUMNS, "raw_line": "string"}
_PRICE_FIELDS = ["ticker", "trade_date", *FACT_DAILY_STOCK.measures]


@dataclass(frozen=True, eq=False)
class Feed:
    """A delimited feed: its landing table, target table and file format.

    ``fields`` lists the field names in positional order; ``header`` is the header row of exported files.
    """

    landing: Table
    target: Table
    file_name: str
    fields: list[str]
    header: str
    separator: str = ","

    @property
    def name(self) -> str:
        return self.landing.name

    @property
    def titles(self) -> list[str]:
        return self.header.split(self.separator)


COMPANY_FEED = Feed(
    landing=Table("company_feed", _RAW_LINE_COLUMNS),
    target=DIM_COMPANY,
    file_name="companies.csv",
    fields=DIM_COMPANY.columns[1:10],
    header="Ticker,CompanyName,Sector,Industry,CEO,Founded,Headquarters,Employees,MarketCapTier",
)

CHANGE_FEED = Feed(
    landing=COMPANY_CHANGES,
    target=DIM_COMPANY,
    file_name="company_changes.csv",
    fields=["change_id", *_CHANGE_COLUMNS],
    header="ChangeId,Ticker,Field,NewValue,ChangedOn",
)

PRICE_FEED = Feed(
    landing=Table(
        "price_feed",
        {**_INGESTION_COLUMNS, **dict.fromkeys([*_PRICE_FIELDS, "surplus"], "string")},
    ),
    target=FACT_DAILY_STOCK,
    file_name="stock_data.csv",
    fields=_PRICE_FIELDS,
    header="Ticker,Date,OpenPrice,HighPrice,LowPrice,ClosePrice,Volume,MarketCap,DailyReturn",
)

FINANCIAL_FEED = Feed(
    landing=Table("financial_feed", _RAW_LINE_COLUMNS),
    target=FACT_FINANCIALS,
    file_name="financials.csv",
    fields=["ticker", "quarter_end", *FACT_FINANCIALS.measures],
    header=(
        "Ticker,QuarterEnd,Revenue,GrossProfit,OperatingIncome,NetIncome,EPS,EBITDA,TotalAssets,TotalLiabilities,"
        "CashAndEquivalents,TotalDebt,FreeCashFlow,RnDExpense,GrossMargin,OperatingMargin,NetMargin,ROE,ROA"
    ),
)

VALUATION_FEED = Feed(
    landing=Table("valuation_feed", _RAW_LINE_COLUMNS),
    target=FACT_VALUATION,
    file_name="valuations.tsv",
    fields=["ticker", "valuation_date", *FACT_VALUATION.measures],
    header=(
        "Ticker\tDate\tPERatio\tForwardPE\tPEGRatio\tPriceToSales\tPriceToBook\tEVToEBITDA\tEVToRevenue\t"
        "DividendYield\tBeta\tShortRatio"
    ),
    separator="\t",
)

FACT_FEEDS = (PRICE_FEED, FINANCIAL_FEED, VALUATION_FEED)
