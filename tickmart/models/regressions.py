"""Linear models: market betas, revenue trends, fair values and trading-range forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import from_date_key
from tickmart.operators.joins import join_group_stats
from tickmart.operators.materialize import materialize, materialize_measured
from tickmart.operators.regression import fit_least_squares
from tickmart.plans.market import FLAT_TOLERANCE, weighted_returns
from tickmart.plans.star import (
    TICKER_WINDOW,
    get_current_versions,
    newest_date,
    get_latest_per_version,
    get_latest_snapshot,
    price_series,
    get_statement_series,
    with_returns,
)

log = logging.getLogger(__name__)

# Keeps the log of the trading range finite on days with no price movement.
_RANGE_FLOOR = 0.001
_RANGE_RIDGE_PENALTY = 10.0


def market_beta(
    prices: DataFrame, companies: DataFrame, min_days: int = 20
) -> DataFrame:
    """Regress each ticker's daily return on the cap-weighted market return to estimate beta and daily alpha."""
    returns = with_returns(price_series(prices, companies, "market_cap"))
    returns = materialize(
        returns.filter("close_return IS NOT NULL").drop("close_price", "market_cap")
    )
    has_market_variance = f"max(index_return) - min(index_return) > {FLAT_TOLERANCE}"
    # Market returns have one row per date, so they are small enough to broadcast.
    return (
        returns.join(F.broadcast(weighted_returns(returns, "date_key")), "date_key")
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(
                f"if({has_market_variance}, regr_slope(close_return, index_return), NULL) AS beta"
            ),
            F.expr(
                f"if({has_market_variance}, regr_intercept(close_return, index_return), NULL) AS alpha"
            ),
        )
        .filter(f"observations >= {min_days}")
    )


def revenue_trend(
    financials: DataFrame, companies: DataFrame, min_quarters: int = 4
) -> DataFrame:
    """Fit an exponential revenue trend per ticker, and return its annual growth factor and next-quarter forecast."""
    return (
        get_statement_series(financials, companies, "revenue")
        .filter("revenue > 0")
        .withColumns(
            {"day": F.unix_date(from_date_key()), "size": F.expr("ln(revenue)")}
        )
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS quarters"),
            F.expr("max(date_key) AS last_date_key"),
            F.expr("exp(365 * regr_slope(size, day)) AS growth_factor"),
            F.expr(
                "exp(avg(size) + regr_slope(size, day) * (max(day) + 91 - avg(day))) AS forecast_revenue"
            ),
        )
        .filter(f"quarters >= {min_quarters}")
    )


def fair_values(
    prices: DataFrame, financials: DataFrame, companies: DataFrame
) -> DataFrame:
    """Predict each company's market cap from its revenue, assets and sector, and compare it with the actual value.

    The model is log-linear with sector fixed effects. Demeaning by sector removes the per-sector
    intercepts, so the fit has only two coefficients regardless of the number of sectors.
    """
    amount_cols = ["market_cap", "revenue", "total_assets"]
    fundamentals = materialize(
        get_latest_snapshot(prices)
        .join(get_current_versions(companies, "ticker", "sector"), "company_key")
        .join(
            get_latest_per_version(financials, "revenue", "total_assets"), "company_key"
        )
        .filter(" AND ".join(f"{col} > 0" for col in amount_cols))
        .select("company_key", "ticker", "sector", *amount_cols)
    )
    # A sector with identical values must demean to exactly 0, which floating-point error in avg() could prevent.
    mean_exprs = [
        f"if(min({col}) = max({col}), ln(min({col})), avg(ln({col})))"
        for col in amount_cols
    ]
    sector_means = fundamentals.groupBy("sector").agg(
        *[F.expr(f"{sql} AS mean_{col}") for col, sql in zip(amount_cols, mean_exprs)]
    )
    demeaned = join_group_stats(
        fundamentals, sector_means, ["sector"], spread_by="company_key"
    ).selectExpr(
        "*", *[f"ln({col}) - mean_{col} AS relative_{col}" for col in amount_cols]
    )
    fit = fit_least_squares(
        demeaned, ["relative_revenue", "relative_total_assets"], "relative_market_cap"
    )
    return demeaned.selectExpr(
        "company_key",
        "ticker",
        "sector",
        "market_cap",
        f"exp(mean_market_cap + {fit.prediction}) AS fitted_cap",
    ).selectExpr("*", "market_cap / fitted_cap AS cap_to_fitted")


def range_forecast(
    prices: DataFrame, companies: DataFrame, lookback_days: int = 20
) -> DataFrame:
    """Forecast each day's trading range in the latest year from the ticker's earlier ranges.

    The model is the trailing monthly mean plus a ridge regression on the other lookback means' deviations from it,
    trained on earlier years only. It is fitted in log space, so it targets the median, which keeps absolute errors
    small. Logs the mean absolute error of the model and of a naive previous-day baseline.
    """
    lookback_windows = {
        "last_day": 1,
        "last_week": 5,
        "last_month": lookback_days,
        "all_time": "UNBOUNDED",
    }
    daily_ranges = materialize(
        price_series(prices, companies, "high_price", "low_price")
        .filter("low_price > 0 AND close_price BETWEEN low_price AND high_price")
        .selectExpr(
            "ticker",
            "date_key",
            "double(high_price - low_price) / double(close_price) AS actual_range",
        )
        .selectExpr("*", f"ln(actual_range + {_RANGE_FLOOR}) AS level")
        .selectExpr(
            "*",
            f"lag(actual_range) OVER ({TICKER_WINDOW}) AS naive_range",
            f"row_number() OVER ({TICKER_WINDOW}) - 1 AS earlier_days",
            *[
                f"avg(level) OVER ({TICKER_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING) AS {name}"
                for name, window_size in lookback_windows.items()
            ],
        )
        .filter(f"earlier_days >= {lookback_days}")
        .withColumn("newest_date", newest_date(prices))
    )
    is_latest_year = "date_key div 10000 = newest_date div 10000"
    features = [
        f"({name} - last_month)" for name in lookback_windows if name != "last_month"
    ]
    fit = fit_least_squares(
        daily_ranges.filter(f"NOT {is_latest_year}"),
        features,
        "level - last_month",
        _RANGE_RIDGE_PENALTY,
    )
    forecasts, metrics = materialize_measured(
        daily_ranges.filter(is_latest_year).selectExpr(
            "ticker",
            "date_key",
            "actual_range",
            "naive_range",
            f"greatest(exp(last_month + {fit.prediction}) - {_RANGE_FLOOR}, 0) AS predicted_range",
        ),
        model="avg(abs(predicted_range - actual_range))",
        naive="avg(abs(naive_range - actual_range))",
    )
    log.info(
        "Mean absolute error of the range: model %(model)s, previous day %(naive)s",
        metrics,
    )
    return forecasts
