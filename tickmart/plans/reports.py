"""Standard reports on companies, prices and quarterly results.

Unless noted otherwise, reports join facts to current company versions by key, which excludes facts
loaded under an expired version. Pass the facts through ``facts.follow_versions`` first to remap
them to the current version instead. Column suffixes: ``_t`` trillions, ``_b`` billions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import from_date_key
from tickmart.functions.finance import to_billions, to_percent, to_trillions
from tickmart.functions.numbers import percent_change
from tickmart.functions.printing import format_currency, format_percent, truncate_text
from tickmart.operators.materialize import materialize_measured
from tickmart.operators.ordering import number_rows, rank_rows
from tickmart.operators.recency import Stretch, read_latest_days, split_into_date_slices
from tickmart.operators.sizing import broadcast_if_few_rows
from tickmart.plans.star import (
    get_current_versions,
    get_latest_statements,
    get_latest_per_version,
    get_latest_snapshot,
    apply_optional_filter,
)
from tickmart.schema import FACT_DAILY_STOCK, FACT_FINANCIALS

_AMOUNT_COLUMNS = ["revenue", "net_income"]
_RATIO_COLUMNS = ["gross_margin", "net_margin", "roe", "roa"]


def market_cap_ranking(
    prices: DataFrame, companies: DataFrame, limit: int = 50
) -> DataFrame:
    """Rank the largest companies by market cap on the latest trading day. Ties share a rank."""
    sort_order = [F.desc_nulls_last("market_cap"), "ticker", "company_key"]
    versions = get_current_versions(companies, "ticker", "company_name", "sector")
    # A rank depends only on the preceding rows, so the limit can be applied before ranking.
    top_companies = (
        get_latest_snapshot(prices)
        .join(versions, "company_key")
        .orderBy(*sort_order)
        .limit(limit)
    )
    ranked = top_companies.selectExpr(
        "*", "bigint(rank() OVER (ORDER BY market_cap DESC NULLS LAST)) AS rank"
    )
    return ranked.orderBy(*sort_order).select(
        *versions.columns, to_trillions("market_cap").alias("market_cap_t"), "rank"
    )


def _aggregate_by_sector(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return (
        df.groupBy("sector")
        .agg(
            F.expr("count(DISTINCT ticker) AS companies"),
            to_trillions("sum(market_cap)").alias("total_market_cap_t"),
            *map(F.expr, agg_exprs),
        )
        .orderBy(F.desc_nulls_last("total_market_cap_t"), "sector")
    )


def sector_breakdown(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ticker count and total market cap per sector on the latest trading day, largest sector first."""
    return _aggregate_by_sector(
        get_latest_snapshot(prices).join(
            get_current_versions(companies, "ticker", "sector"), "company_key"
        )
    )


def sector_analysis(
    prices: DataFrame, financials: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the sector breakdown with the average of the companies' latest revenue and margins."""
    company_metrics = (
        get_latest_snapshot(prices)
        .join(get_current_versions(companies, "ticker", "sector"), "company_key")
        .join(
            get_latest_per_version(financials, "revenue", "gross_margin", "net_margin"),
            "company_key",
            "left",
        )
    )
    return _aggregate_by_sector(
        company_metrics,
        "try_divide(double(sum(revenue)), count(revenue)) / 1e9 AS avg_revenue_b",
        "try_divide(double(sum(gross_margin) * 100), count(gross_margin)) AS avg_gross_margin_pct",
        "try_divide(double(sum(net_margin) * 100), count(net_margin)) AS avg_net_margin_pct",
    )


def top_revenue(
    financials: DataFrame, companies: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top companies by revenue at the latest quarter end in the whole table, with ratios as fractions."""
    versions = get_current_versions(companies, "ticker", "company_name")
    return (
        get_latest_snapshot(financials)
        .join(versions, "company_key")
        .orderBy(F.desc_nulls_last("revenue"), "ticker", "company_key")
        .limit(limit)
        .select(
            *versions.columns,
            *[to_billions(amount).alias(f"{amount}_b") for amount in _AMOUNT_COLUMNS],
            *_RATIO_COLUMNS,
        )
    )


def company_market_caps(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """List current companies, numbered in ticker order, with their market cap on the latest trading day (0 if missing)."""
    attributes = ["ticker", "company_name", "sector", "industry"]
    caps = get_latest_snapshot(prices).select("company_key", "market_cap")
    company_caps = get_current_versions(companies, *attributes).join(
        caps, "company_key", "left"
    )
    return number_rows(company_caps, ["ticker", "company_key"], "row_no").select(
        "company_key",
        "row_no",
        *attributes,
        to_billions("coalesce(market_cap, 0)").alias("market_cap_b"),
    )


def sector_list(companies: DataFrame) -> DataFrame:
    """List the distinct sectors of current companies in ascending order, for use as filter options."""
    return companies.filter("is_current").select("sector").distinct().orderBy("sector")


def ticker_list(companies: DataFrame) -> DataFrame:
    """List the tickers and names of current companies in ticker order, for use as filter options."""
    return (
        companies.filter("is_current")
        .select("ticker", "company_name")
        .orderBy("ticker", "company_key")
    )


def company_directory(companies: DataFrame, sector: str | None = None) -> DataFrame:
    """List the profiles of current companies in ticker order, optionally filtered by sector."""
    profile_columns = [
        "ticker",
        "company_name",
        "sector",
        "industry",
        "ceo",
        "headquarters",
        "employees",
        "market_cap_tier",
    ]
    return apply_optional_filter(
        get_current_versions(companies, *profile_columns), "sector", sector
    ).orderBy("ticker", "company_key")


def recent_prices(
    prices: DataFrame | Sequence[Stretch],
    companies: DataFrame,
    ticker: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the most recent price rows, optionally filtered by ticker. ``limit`` applies overall, not per ticker.

    Given ``Warehouse.stretches``, this scans months newest first and stops once it has ``limit`` rows. That happens
    immediately in any large market, while for a long-inactive ticker the scan goes back as far as its rows. No month is
    scanned for a ticker without a current version, and ``get_price_segments`` prunes the months in which a ticker has
    no rows. A plain DataFrame is scanned by date range instead.
    """
    segments = (
        split_into_date_slices(prices) if isinstance(prices, DataFrame) else prices
    )
    versions, key_filter = (
        apply_optional_filter(
            get_current_versions(companies, "ticker"), "ticker", ticker
        ),
        "true",
    )
    if ticker is not None:
        bound_exprs = {"low": "min(company_key)", "high": "max(company_key)"}
        versions, key_stats = materialize_measured(
            versions, count="count(*)", **bound_exprs
        )
        versions = broadcast_if_few_rows(versions, key_stats["count"])
        if key_stats["count"]:
            key_filter = (
                f"company_key BETWEEN {key_stats['low']} AND {key_stats['high']}"
            )
        else:
            segments, key_filter = segments[:1], "false"
    return (
        read_latest_days(
            segments,
            lambda df: df.filter(key_filter).join(versions, "company_key"),
            limit,
        )
        .orderBy(F.desc("date_key"), "ticker", "company_key")
        .limit(limit)
        .select(
            "stock_fact_key",
            "ticker",
            from_date_key().alias("full_date"),
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "volume",
            to_billions("market_cap").alias("market_cap_b"),
            "daily_return",
        )
    )


def _get_latest_metrics(financials: DataFrame, companies: DataFrame) -> DataFrame:
    return get_latest_statements(
        financials, companies, _AMOUNT_COLUMNS + _RATIO_COLUMNS, ["company_name"]
    ).select(
        "company_key",
        "ticker",
        "company_name",
        *[to_billions(amount).alias(f"{amount}_b") for amount in _AMOUNT_COLUMNS],
        *[to_percent(ratio).alias(f"{ratio}_pct") for ratio in _RATIO_COLUMNS],
    )


def latest_financials(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the latest quarter for each current company, with ratios as percentages, highest revenue first."""
    return _get_latest_metrics(financials, companies).orderBy(
        F.desc_nulls_last("revenue_b"), "ticker", "company_key"
    )


def format_latest_financials(
    financials: DataFrame, companies: DataFrame, max_name_length: int = 23
) -> DataFrame:
    """Format the latest financials for display: ``$1.2B``, ``3.4%`` and truncated company names."""
    return _get_latest_metrics(financials, companies).select(
        "company_key",
        "ticker",
        truncate_text("company_name", max_name_length).alias("company_label"),
        *[
            format_currency(f"{amount}_b", "B").alias(f"{amount}_label")
            for amount in _AMOUNT_COLUMNS
        ],
        *[
            format_percent(f"{ratio}_pct").alias(f"{ratio}_label")
            for ratio in _RATIO_COLUMNS
        ],
    )


def market_cap_rank_history(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Rank all current companies by market cap on each trading day, latest day first."""
    caps = prices.select("date_key", "company_key", "market_cap").join(
        get_current_versions(companies, "ticker", "company_name"), "company_key"
    )
    return rank_rows(
        caps, "date_key", "-bigint(market_cap * 100)", "company_key", "ranking"
    ).select(
        from_date_key().alias("full_date"),
        "company_key",
        "ticker",
        "company_name",
        to_trillions("market_cap").alias("market_cap_t"),
        "ranking",
    )


def sector_quarterly_performance(
    financials: DataFrame, valuations: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate revenue, average P/E and net income by sector and calendar quarter, latest quarter first.

    Only statements with a valuation on exactly the same date are included.
    """
    return (
        financials.select("company_key", "date_key", *_AMOUNT_COLUMNS)
        .join(
            valuations.select("company_key", "date_key", "pe_ratio"),
            ["company_key", "date_key"],
        )
        .join(get_current_versions(companies, "sector"), "company_key")
        .withColumn("full_date", from_date_key())
        .groupBy(
            "sector",
            F.expr("year(full_date) AS year"),
            F.expr("quarter(full_date) AS quarter"),
        )
        .agg(
            to_billions("sum(revenue)").alias("total_revenue_b"),
            F.expr("try_divide(double(sum(pe_ratio)), count(pe_ratio)) AS avg_pe"),
            to_billions("sum(net_income)").alias("total_net_income_b"),
        )
        .orderBy(F.desc("year"), F.desc("quarter"), "sector")
    )


def yoy_revenue_growth(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each ticker's annual revenue growth over its previous available year, across all company versions.

    Partial years are compared without adjustment. Growth is null when the prior revenue is 0.
    """
    annual_revenue = (
        financials.join(companies.select("company_key", "ticker"), "company_key")
        .groupBy("ticker", F.expr("int(date_key div 10000) AS year"))
        .agg(F.expr("sum(revenue) AS total"))
        .selectExpr("*", "lag(total) OVER (PARTITION BY ticker ORDER BY year) AS prior")
    )
    return (
        annual_revenue.filter("prior IS NOT NULL")
        .select(
            "ticker",
            "year",
            to_billions("total").alias("revenue_b"),
            percent_change("total", "prior").alias("yoy_growth_pct"),
        )
        .orderBy(F.desc("year"), F.desc_nulls_last("yoy_growth_pct"), "ticker")
    )


# Reports that use only the latest date of a fact table, so its older partitions can be skipped.
LATEST_DATE_ONLY_REPORTS = {
    market_cap_ranking: FACT_DAILY_STOCK,
    sector_breakdown: FACT_DAILY_STOCK,
    sector_analysis: FACT_DAILY_STOCK,
    company_market_caps: FACT_DAILY_STOCK,
    top_revenue: FACT_FINANCIALS,
}
