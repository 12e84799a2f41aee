"""Model entry points. Each takes a Spark session and a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickmart.models import anomalies, peers, regressions
from tickmart.models.factors import fit_factor_model
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS, PRICE_FEED
from tickmart.sources.dataset import read_tables


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's beta and alpha against the cap-weighted market."""
    return regressions.market_beta(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ticker's revenue growth trend and forecast its next quarter."""
    return regressions.revenue_trend(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def fair_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's market cap with the value predicted from its revenue, assets and sector."""
    tables = read_tables(
        spark,
        data_dir,
        FACT_DAILY_STOCK,
        FACT_FINANCIALS,
        DIM_COMPANY,
        newest=FACT_DAILY_STOCK,
    )
    return regressions.fair_values(*tables)


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's daily trading range over the latest year."""
    return regressions.range_forecast(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    )


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five nearest peers. Despite the name, the search is exact."""
    return peers.nearest_peers(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into eight clusters by margins and returns."""
    return peers.peer_clusters(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector from its latest financial statement."""
    return peers.classify_sectors(
        *read_tables(spark, data_dir, FACT_FINANCIALS, DIM_COMPANY)
    )


def return_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's exposure to the three common factors of daily returns."""
    return fit_factor_model(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    ).exposures


def factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the returns of the three common factors for each trading day."""
    return fit_factor_model(
        *read_tables(spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY)
    ).factor_returns


def price_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each price feed line for anomalies against its ticker's stored history."""
    return anomalies.score_price_lines(
        *read_tables(spark, data_dir, PRICE_FEED.landing, FACT_DAILY_STOCK, DIM_COMPANY)
    )
