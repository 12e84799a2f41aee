"""Anomaly scoring of incoming price feed lines to detect likely supplier errors.

A line that fails validation, such as one with a high below its low, is always flagged. All others are compared
with their ticker's baseline on six signals: price, volume, daily range, move from the open, share count implied
by the market cap, and error in the reported return. Baselines use the median and interquartile range (IQR), so
outliers already in the warehouse do not mask new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickmart.functions.dates import parse_feed_date, from_date_key
from tickmart.functions.numbers import NULL_TEXT, parse_feed_numbers
from tickmart.operators.joins import skew_aware_join
from tickmart.operators.materialize import materialize_to_parquet
from tickmart.operators.sizing import repartition_small_input
from tickmart.plans.star import TICKER_WINDOW, price_series
from tickmart.plans.validation import has_missing_fields
from tickmart.schema import CALENDAR_YEARS, FACT_DAILY_STOCK, PRICE_FEED

# Signal name -> (SQL expression, minimum spread). The minimum prevents false positives on low-volatility tickers.
_SIGNALS = {
    "price": ("ln(close_price)", 0.01),
    "volume": ("ln(volume)", 0.3),
    "range": ("ln(high_price) - ln(low_price)", 0.01),
    "open": ("ln(open_price) - ln(close_price)", 0.015),
    "shares": ("ln(market_cap) - ln(close_price)", 0.05),
    "stated_return": (
        "daily_return - try_divide(double(close_price), open_price) + 1",
        0.01,
    ),
}

# Score assigned to lines that fail validation.
MAX_ANOMALY_SCORE = 1000.0
_IQR_PER_STDDEV = 1.349
_TRADING_DAYS_PER_DAY = 5 / 7
_RECENT_DAYS = 5


def _with_signals(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{sql} AS {signal}_sign" for signal, (sql, _) in _SIGNALS.items()]
    )


def _quartile_sql(expr: str, quartile: int) -> str:
    return f"percentile_approx({expr}, array(0.25, 0.5, 0.75), 100)[{quartile - 1}]"


def _robust_stddev_sql(expr: str) -> str:
    return f"({_quartile_sql(expr, 3)} - {_quartile_sql(expr, 1)}) / {_IQR_PER_STDDEV}"


def build_ticker_profiles(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each ticker's baseline ``<signal>_level`` and ``<signal>_spread``, and the ``last_day`` of its history.

    Prices are non-stationary, so the price level uses only the last few days and its spread uses daily changes.
    """
    measures = [
        measure for measure in FACT_DAILY_STOCK.measures if measure != "close_price"
    ]
    daily_signals = _with_signals(
        price_series(prices, companies, *measures)
    ).selectExpr(
        "*",
        f"price_sign - lag(price_sign) OVER ({TICKER_WINDOW}) AS price_move",
        f"if(lead(date_key, {_RECENT_DAYS}) OVER ({TICKER_WINDOW}) IS NULL, price_sign, NULL) AS recent_price",
    )
    agg_exprs = []
    for signal, (_, min_spread) in _SIGNALS.items():
        level_col, spread_col = (
            ("recent_price", "price_move")
            if signal == "price"
            else (f"{signal}_sign", f"{signal}_sign")
        )
        agg_exprs.append(f"{_quartile_sql(level_col, 2)} AS {signal}_level")
        agg_exprs.append(
            f"greatest({_robust_stddev_sql(spread_col)}, {min_spread}) AS {signal}_spread"
        )
    return daily_signals.groupBy("ticker").agg(
        from_date_key("max(date_key)").alias("last_day"), *map(F.expr, agg_exprs)
    )


def _market_profile(profiles: DataFrame) -> Row:
    """Return each signal's fallback ``(level, spread)`` for tickers without history.

    The spread combines between-ticker and within-ticker variation.
    """
    agg_exprs = []
    for signal in _SIGNALS:
        between_std = _robust_stddev_sql(f"{signal}_level")
        within_std = _quartile_sql(f"{signal}_spread", 2)
        agg_exprs.append(
            f"array({_quartile_sql(f'{signal}_level', 2)}, hypot({between_std}, {within_std}))"
        )
    return profiles.selectExpr(*agg_exprs).toDF(*_SIGNALS).first()


def _parse_lines(price_lines: DataFrame, years: range) -> DataFrame:
    """Parse each line's date and measures, and record the first validation check it fails in ``fault``."""
    measure_types = {
        measure: FACT_DAILY_STOCK.types[measure]
        for measure in FACT_DAILY_STOCK.measures
    }
    fault_conditions = {
        "short_line": "is_short",
        "no_ticker": "ticker = ''",
        "bad_date": "trade_date IS NULL",
        "bad_number": " OR ".join(
            f"{name} IS NULL AND trim(stated.{name}) != '{NULL_TEXT}'"
            for name in measure_types
        ),
        "price_not_positive": "least(open_price, high_price, low_price, close_price) <= 0",
        "high_below_low": "high_price < low_price",
        "outside_range": "greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price",
        "volume_not_positive": "volume <= 0",
        "market_cap_not_positive": "market_cap <= 0",
    }
    fault_cases = " ".join(
        f"WHEN {condition} THEN '{fault}'"
        for fault, condition in fault_conditions.items()
    )
    return (
        repartition_small_input(price_lines, "line_id")
        .selectExpr(
            "*",
            f"{has_missing_fields(PRICE_FEED)} AS is_short",
            f"struct({', '.join(measure_types)}) AS stated",
        )
        .withColumns(
            {
                "trade_date": parse_feed_date("trade_date", years),
                **parse_feed_numbers(measure_types),
            }
        )
        .selectExpr(
            "line_id",
            "ticker",
            "trade_date",
            *measure_types,
            f"CASE {fault_cases} END AS fault",
        )
    )


def score_price_lines(
    price_lines: DataFrame,
    prices: DataFrame,
    companies: DataFrame,
    threshold: float = 8.0,
    years: range = CALENDAR_YEARS,
) -> DataFrame:
    """Return one row per feed line, with an absolute robust z-score for each signal.

    The price tolerance grows with the square root of the time since the ticker's history ends. Tickers without
    history fall back to the market-wide baseline. ``anomaly_score`` is the highest score and ``reason`` names
    its signal. Lines that fail validation score ``MAX_ANOMALY_SCORE`` and report the failed check as the reason.
    """
    profiles = materialize_to_parquet(build_ticker_profiles(prices, companies))
    drift_scale = f"sqrt({_RECENT_DAYS} + abs(datediff(trade_date, last_day)) * {_TRADING_DAYS_PER_DAY}D)"
    scores = {
        f"{signal}_score": F.coalesce(
            F.expr(
                f"abs({signal}_sign - {signal}_level) / {signal}_spread / {drift_scale if signal == 'price' else 1}"
            ),
            F.abs(F.col(f"{signal}_sign") - F.lit(market_level)) / F.lit(market_spread),
        )
        for signal, (market_level, market_spread) in _market_profile(profiles)
        .asDict()
        .items()
    }
    line_signals = _with_signals(_parse_lines(price_lines, years))
    reason_cases = " ".join(
        f"WHEN {signal}_score THEN '{signal}'" for signal in _SIGNALS
    )
    return (
        skew_aware_join(
            line_signals, profiles, ["ticker"], "line_id", as_skewed_as=price_lines
        )
        .withColumns(scores)
        .withColumn(
            "anomaly_score",
            F.expr(
                f"if(fault IS NULL, greatest({', '.join(scores)}, 0), {MAX_ANOMALY_SCORE}D)"
            ),
        )
        .selectExpr(
            "line_id",
            "ticker",
            "trade_date",
            "last_day IS NOT NULL AS has_history",
            *scores,
            "anomaly_score",
            f"coalesce(fault, CASE anomaly_score {reason_cases} END) AS reason",
            f"anomaly_score >= {threshold} AS is_suspect",
        )
    )
