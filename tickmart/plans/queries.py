"""Entry points for the read-only reports, audits and analyses. Each takes a Spark session and a dataset directory.

The ``sql`` directory holds equivalent DuckDB queries, and the tests compare the results of the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickmart.operators.joins import union_all
from tickmart.plans import (
    audits,
    backtest,
    feeds,
    fundamentals,
    indicators,
    market,
    reports,
    sketches,
)
from tickmart.plans.retrospect import Retrospect
from tickmart.plans.star import (
    get_current_versions,
    price_series,
    get_current_or_latest_versions,
    get_statement_series,
)
from tickmart.schema import (
    API_PAYLOADS,
    COMPANY_FEED,
    DIM_COMPANY,
    FACT_DAILY_STOCK,
    FACT_FINANCIALS,
    FACT_TABLES,
    FACT_VALUATION,
    PRICE_FEED,
    TICKER_UNIVERSE,
    Table,
)
from tickmart.sources import payloads
from tickmart.sources.dataset import (
    read_price_segments,
    read_table,
    read_tables,
    read_until,
)

# Default as-of date for the point-in-time reports.
YEAR_END = date(2025, 12, 31)


def _read_price_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return price_series(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY), *columns
    )


def _read_tables_with_latest(
    spark: SparkSession, data_dir: str, facts: Table, *others: Table
) -> list[DataFrame]:
    return read_tables(spark, data_dir, facts, *others, newest=facts)


def select_universe(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Return the tickers that an extract of the ``top`` largest symbols would cover."""
    return feeds.select_top_tickers(read_table(spark, data_dir, TICKER_UNIVERSE), top)


def parse_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every quote in the daily payloads into a typed row."""
    return payloads.daily_quotes(read_table(spark, data_dir, API_PAYLOADS))


def parse_company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid company overview into a typed row."""
    return payloads.parse_company_overviews(read_table(spark, data_dir, API_PAYLOADS))


def parse_income_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first four dated reports of each income statement payload into typed rows."""
    return payloads.income_statements(read_table(spark, data_dir, API_PAYLOADS))


def parse_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first four dated reports of each balance sheet payload into typed rows."""
    return payloads.balance_sheets(read_table(spark, data_dir, API_PAYLOADS))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downloads that a restarted extract still needs to request."""
    return audits.refetch_list(
        *read_tables(spark, data_dir, API_PAYLOADS, TICKER_UNIVERSE)
    )


def payload_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed downloads per day and endpoint, and how many were recovered by a prompt retry."""
    return audits.payload_failures(read_table(spark, data_dir, API_PAYLOADS))


def market_cap_ranking(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Rank the largest companies by market cap on the latest trading day."""
    return reports.market_cap_ranking(
        *_read_tables_with_latest(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY), limit
    )


def sector_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count and total market cap per sector on the latest trading day."""
    return reports.sector_breakdown(
        *_read_tables_with_latest(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def top_revenue(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top companies by revenue at the latest quarter end."""
    return reports.top_revenue(
        *_read_tables_with_latest(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY), limit
    )


def company_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all current companies, numbered in ticker order, with their latest market cap."""
    return reports.company_market_caps(
        *_read_tables_with_latest(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def sector_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct sectors of current companies."""
    return reports.sector_list(read_table(spark, data_dir, DIM_COMPANY))


def ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current tickers and their company names."""
    return reports.ticker_list(read_table(spark, data_dir, DIM_COMPANY))


def company_directory(
    spark: SparkSession, data_dir: str, sector: str | None = "Computing"
) -> DataFrame:
    """List the current companies in ``sector``, or in all sectors if it is ``None``."""
    return reports.company_directory(read_table(spark, data_dir, DIM_COMPANY), sector)


def recent_prices(
    spark: SparkSession, data_dir: str, ticker: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the most recent price rows of current companies, optionally filtered by ticker."""
    return reports.recent_prices(
        *read_price_segments(spark, data_dir, ticker), ticker, limit
    )


def idle_ticker_prices(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the latest price rows of the current ticker with the stalest prices, to check whether it is delisted."""
    prices, companies = read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    last_price_dates = (
        prices.join(get_current_versions(companies, "ticker"), "company_key")
        .groupBy("ticker")
        .max("date_key")
    )
    stalest_row = last_price_dates.orderBy("max(date_key)", "ticker").first()
    return recent_prices(spark, data_dir, stalest_row and stalest_row.ticker, limit)


def latest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarterly financials for each current company."""
    return reports.latest_financials(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def latest_financials_across_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest quarterly financials, including those loaded under a now-expired version."""
    financials, companies = read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    versions = get_current_or_latest_versions(companies)
    statements = get_statement_series(financials, companies, *FACT_FINANCIALS.measures)
    return reports.latest_financials(
        statements.join(versions.select("ticker", "company_key"), "ticker"), versions
    )


def recent_prices_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date = YEAR_END,
    ticker: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest price rows as of ``day`` for companies valid on that date, optionally filtered by ticker."""
    segments, companies = read_price_segments(spark, data_dir, ticker)
    view = Retrospect.of(companies, day).only(ticker)
    return reports.recent_prices(
        view.stretches(segments, FACT_DAILY_STOCK), view.companies, ticker, limit
    )


def sector_breakdown_as_of(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Return the sector breakdown for the last trading day on or before ``day``, using point-in-time sectors."""
    segments, companies = read_price_segments(spark, data_dir)
    view = Retrospect.of(companies, day)
    return reports.sector_breakdown(
        view.newest(segments, FACT_DAILY_STOCK), view.companies
    )


def latest_financials_as_of(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Return the latest quarter ending on or before ``day`` for each company with a valid version on that date."""
    financials, companies = read_until(spark, data_dir, FACT_FINANCIALS, day)
    view = Retrospect.of(companies, day)
    return reports.latest_financials(
        view.history(financials, FACT_FINANCIALS), view.companies
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current company's latest quarterly financials, formatted for display."""
    return reports.format_latest_financials(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def sector_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sectors by market cap, with the average of their companies' latest revenue and margins."""
    return reports.sector_analysis(
        *_read_tables_with_latest(
            spark, data_dir, FACT_DAILY_STOCK, FACT_FINANCIALS, DIM_COMPANY
        )
    )


def market_cap_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all current companies by market cap on each trading day."""
    return reports.market_cap_rank_history(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def sector_quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, average P/E and net income by sector and calendar quarter."""
    tables = read_tables(spark, data_dir, FACT_FINANCIALS, FACT_VALUATION, DIM_COMPANY)
    return reports.sector_quarterly_performance(*tables)


def yoy_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annual revenue growth over its previous available year."""
    return reports.yoy_revenue_growth(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema constraint violations per column and rule in the company and price feeds."""
    tables = read_tables(
        spark, data_dir, COMPANY_FEED.landing, PRICE_FEED.landing, DIM_COMPANY
    )
    return audits.constraint_violations(*tables)


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, null and length constraint violations in the stored company and fact tables."""
    tables = (DIM_COMPANY, *FACT_TABLES)
    dfs_by_table = dict(zip(tables, read_tables(spark, data_dir, *tables)))
    return union_all(
        audits.table_violations(df, table, dfs_by_table[DIM_COMPANY])
        for table, df in dfs_by_table.items()
    )


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored price rows that are incomplete or internally inconsistent."""
    return audits.price_issues(read_table(spark, data_dir, FACT_DAILY_STOCK))


def financial_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported margins and returns that do not reconcile with the stored amounts."""
    return audits.find_ratio_mismatches(read_table(spark, data_dir, FACT_FINANCIALS))


def issuer_sector_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market cap per sector on the latest trading day, deduplicated by issuer."""
    return market.issuer_sector_caps(
        *_read_tables_with_latest(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-day and 200-day moving averages of the close per ticker and trading day."""
    return indicators.with_moving_averages(_read_price_series(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index per ticker and trading day."""
    return indicators.with_rsi(_read_price_series(spark, data_dir)).drop("close_price")


def moving_average_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a ticker's 50-day moving average crosses its 200-day moving average."""
    return indicators.moving_average_crossovers(_read_price_series(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD indicator per ticker and trading day."""
    return indicators.macd(_read_price_series(spark, data_dir))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into weekly and monthly bars per ticker."""
    return indicators.price_bars(
        _read_price_series(
            spark, data_dir, "open_price", "high_price", "low_price", "volume"
        )
    )


def forward_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's close to every calendar day, including weekends and holidays."""
    return indicators.forward_fill(_read_price_series(spark, data_dir))


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day volatility and 52-week high and low per ticker and trading day."""
    return indicators.rolling_risk(_read_price_series(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return indicators.max_drawdown(_read_price_series(spark, data_dir))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of missing trading days for each ticker."""
    return market.price_gaps(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return market.top_movers(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners and new highs, and compute the advance-decline line."""
    return market.market_breadth(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cap-weighted price index per sector."""
    return market.sector_index(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's daily market share and concentration metrics."""
    return market.sector_concentration(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector index weights, capped at 10% per company."""
    return market.capped_index_weights(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def top_rank_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that enter or leave the top 50 by market cap between consecutive trading days."""
    return market.top_rank_turnover(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticker transitions between market cap tiers from one quarter to the next."""
    return market.tier_migration(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns among the 500 largest companies."""
    return market.return_correlations(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def trailing_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month revenue, income and margin for each statement."""
    return fundamentals.trailing_twelve_months(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and net income by sector, fiscal year and fiscal quarter, with subtotals."""
    return fundamentals.fiscal_rollup(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def industry_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's latest revenue and net margin within its industry."""
    return fundamentals.industry_peer_ranks(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price feed's distinct tickers and cumulative distinct quotes per received date."""
    return sketches.estimate_feed_coverage(
        read_table(spark, data_dir, PRICE_FEED.landing)
    )


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter tickers in the price feed per received date."""
    return sketches.estimate_heavy_hitters(
        read_table(spark, data_dir, PRICE_FEED.landing)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per sector and year."""
    return sketches.estimate_return_quantiles(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns of P/E quintile portfolios to test whether low-P/E stocks outperform high-P/E stocks."""
    return backtest.valuation_backtest(
        *read_tables(spark, data_dir, FACT_VALUATION, FACT_DAILY_STOCK, DIM_COMPANY)
    )
