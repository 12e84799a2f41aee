"""Backtest portfolios that are rebalanced monthly using the previous month's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.operators.ordering import number_rows
from tickmart.operators.selection import first_per_key
from tickmart.plans.star import newest_date
from tickmart.schema import FACT_DAILY_STOCK, FACT_VALUATION


def _month_index_sql(date_key: str) -> str:
    return f"{date_key} div 10000 * 12 + {date_key} div 100 % 100 - 1"


def _month_end_values(
    facts: DataFrame, companies: DataFrame, fact_key: str, measure: str
) -> DataFrame:
    """Return the last positive ``measure`` for each ticker and month."""
    positive_facts = facts.filter(f"{measure} > 0").join(companies, "company_key")
    with_month = positive_facts.selectExpr(
        "ticker",
        f"{_month_index_sql('date_key')} AS month",
        "date_key",
        fact_key,
        measure,
    )
    return first_per_key(with_month, ["ticker", "month"], "-date_key", fact_key).select(
        "ticker", "month", measure
    )


def valuation_backtest(
    valuations: DataFrame,
    prices: DataFrame,
    companies: DataFrame,
    ratio: str = "pe_ratio",
    portfolios: int = 5,
) -> DataFrame:
    """Compute the monthly returns of equal-sized, equal-weighted ``portfolios``, ranked by ascending ``ratio``.

    Constituents are the tickers with a close and a ratio in the previous month. A constituent with no close in the
    holding month gets a return of 0, so that delisted tickers are not silently dropped from the backtest.
    """
    next_month_window = (
        "PARTITION BY ticker ORDER BY month RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    )
    forward_return_sql = f"coalesce(double(max(close_price) OVER ({next_month_window})) / double(close_price) - 1, 0) AS gain"
    constituents = (
        _month_end_values(prices, companies, FACT_DAILY_STOCK.key, "close_price")
        .selectExpr("ticker", "month", forward_return_sql)
        .join(
            _month_end_values(valuations, companies, FACT_VALUATION.key, ratio),
            ["ticker", "month"],
        )
        .withColumn("newest_date", newest_date(prices))
        .filter(f"month < {_month_index_sql('newest_date')}")
    )
    ranked = number_rows(constituents, ["month", ratio, "ticker"], "row_no")
    monthly_stats = ranked.groupBy("month").agg(
        F.expr("min(row_no) AS first_no"),
        F.expr("count(*) AS tickers"),
        F.expr("avg(gain) AS market_return"),
    )
    quintile = F.expr(
        f"int(1 + {portfolios} * (row_no - first_no) div tickers) AS quintile"
    )
    # The aggregates have only a few rows per calendar month, so the broadcast and the window are cheap.
    return (
        ranked.join(F.broadcast(monthly_stats), "month")
        .groupBy(
            F.expr("int((month + 1) div 12 * 100 + (month + 1) % 12 + 1) AS month_key"),
            quintile,
        )
        .agg(
            F.expr("count(*) AS members"),
            F.expr("avg(gain) AS portfolio_return"),
            F.expr("avg(gain - market_return) AS excess_return"),
        )
        .withColumn(
            "growth",
            F.product(1 + F.col("portfolio_return")).over(
                Window.partitionBy("quintile").orderBy("month_key")
            ),
        )
    )
