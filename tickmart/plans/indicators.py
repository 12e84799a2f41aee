"""Technical indicators over a price series with one row per ticker and date, as returned by ``star.price_series``.

Windows count trading rows, not calendar days, and span company versions. Prices are converted to integer cents
wherever a result is rounded or compared, to keep it exact. All indicators share one shuffle by ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import from_date_key, week_of_year
from tickmart.operators.ordering import with_rolling_min_max
from tickmart.plans.star import (
    TICKER_WINDOW,
    TICKER_CUMULATIVE_WINDOW,
    build_trailing_window,
    with_returns,
)
from tickmart.schema import PRICE

MOVING_AVERAGE_WINDOWS = (50, 200)
TRADING_DAYS_PER_YEAR = 252

_CLOSE_CENTS_SQL = "bigint(close_price * 100)"
_ROW_NUMBER_SQL = f"row_number() OVER ({TICKER_WINDOW})"


def _divide_to_hundredths_sql(
    numerator: str, denominator: str | int, sql_type: str
) -> str:
    """Return SQL for a non-negative quotient of integers, rounded half up and then scaled by 0.01."""
    return f"cast((2 * {numerator} + {denominator}) div (2 * {denominator}) * 0.01 AS {sql_type})"


def _with_window_sums(series: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add ``_sum_<n>``, the rolling sum of the last n closes in cents; null until n rows are available.

    Each sum is the difference of two running totals, so its cost is independent of the window length.
    """
    running_totals = series.selectExpr(
        "*",
        f"sum({_CLOSE_CENTS_SQL}) OVER ({TICKER_CUMULATIVE_WINDOW}) AS _total",
        f"{_ROW_NUMBER_SQL} AS _rows",
    )
    sum_exprs = [
        f"if(_rows >= {length}, _total - lag(_total, {length}, 0) OVER ({TICKER_WINDOW}), NULL) AS _sum_{length}"
        for length in lengths
    ]
    return running_totals.selectExpr(*series.columns, *sum_exprs)


def with_moving_averages(
    series: DataFrame, lengths: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Add ``moving_avg_<n>``, the mean of the last n closes rounded to the cent; null until n rows are available."""
    average_exprs = [
        f"{_divide_to_hundredths_sql(f'_sum_{length}', length, PRICE)} AS moving_avg_{length}"
        for length in lengths
    ]
    return _with_window_sums(series, lengths).selectExpr(
        *series.columns, *average_exprs
    )


def with_rsi(series: DataFrame, length: int = 14) -> DataFrame:
    """Add ``rsi``: gains as a percentage of total absolute movement over the last ``length`` changes; 50 if flat."""
    # Lagging a plain column lets Spark evaluate it in the same pass as the preceding window.
    price_changes = series.selectExpr(
        "*",
        f"bigint((close_price - lag(close_price) OVER ({TICKER_WINDOW})) * 100) AS _change",
    )
    rolling_sums = price_changes.selectExpr(
        "*",
        f"sum(greatest(_change, 0)) OVER ({build_trailing_window(length)}) AS _gains",
        f"sum(abs(_change)) OVER ({build_trailing_window(length)}) AS _movement",
        f"{_ROW_NUMBER_SQL} AS _rows",
    )
    rsi_sql = _divide_to_hundredths_sql(
        "10000 * _gains", "nullif(_movement, 0)", "decimal(6,2)"
    )
    return rolling_sums.selectExpr(
        *series.columns,
        f"if(_rows > {length}, coalesce({rsi_sql}, 50.00), NULL) AS rsi",
    )


def moving_average_crossovers(
    series: DataFrame, fast: int = 50, slow: int = 200, horizon: int = 20
) -> DataFrame:
    """Find the dates where the fast moving average crosses the slow one, with the ``horizon``-row forward return."""
    spread_signs = _with_window_sums(series, [fast, slow]).selectExpr(
        "ticker",
        "date_key",
        "close_price",
        f"sign(_sum_{fast} * {slow} - _sum_{slow} * {fast}) AS side",
        f"lead(close_price, {horizon}) OVER ({TICKER_WINDOW}) AS later_close",
    )
    return (
        spread_signs.filter("side != 0")
        .selectExpr("*", f"lag(side) OVER ({TICKER_WINDOW}) AS previous_side")
        .filter("side != previous_side")
        .selectExpr(
            "ticker",
            "date_key",
            "if(side > 0, 'golden', 'death') AS direction",
            "close_price",
            f"double(later_close) / double(close_price) - 1 AS return_{horizon}",
        )
    )


def price_bars(series: DataFrame) -> DataFrame:
    """Aggregate a daily OHLCV series into weekly and monthly bars."""
    with_dates = series.withColumn("day", from_date_key()).withColumn(
        "week", week_of_year("day")
    )
    periods_sql = "inline(array(struct('week' AS grain, week AS period), struct('month' AS grain, month(day) AS period)))"
    return (
        with_dates.selectExpr("*", "year(day) AS year", periods_sql)
        .groupBy("ticker", "grain", "year", "period")
        .agg(
            F.expr(
                "min_by(open_price, if(open_price > 0, date_key, NULL)) AS open_price"
            ),
            F.expr("max(if(high_price > 0, high_price, NULL)) AS high_price"),
            F.expr("min(if(low_price > 0, low_price, NULL)) AS low_price"),
            F.expr("max_by(close_price, date_key) AS close_price"),
            F.expr("coalesce(sum(volume), 0) AS volume"),
            F.expr("count(*) AS trading_days"),
        )
    )


def forward_fill(series: DataFrame) -> DataFrame:
    """Forward-fill the close for every calendar day from a ticker's first row to its last, with its age in days."""
    days_until_next_sql = f"datediff(lead(day) OVER ({TICKER_WINDOW}), day)"
    return (
        series.withColumn("day", from_date_key())
        .selectExpr(
            "ticker",
            "day",
            "close_price",
            f"coalesce({days_until_next_sql}, 1) AS days_in_force",
        )
        .selectExpr("*", "explode(sequence(0, days_in_force - 1)) AS days_old")
        .selectExpr(
            "ticker", "date_add(day, days_old) AS full_date", "close_price", "days_old"
        )
    )


def rolling_risk(series: DataFrame, length: int = 20) -> DataFrame:
    """Compute the annualised volatility of the last ``length`` returns, and the 52-week high and low."""
    volatility_sql = f"stddev_samp(close_return) OVER ({build_trailing_window(length)}) * sqrt({TRADING_DAYS_PER_YEAR})"
    with_volatility = with_returns(series).selectExpr(
        "ticker",
        "date_key",
        "close_price",
        f"if({_ROW_NUMBER_SQL} > {length}, {volatility_sql}, NULL) AS volatility_{length}",
    )
    with_epoch_day = with_volatility.withColumn("day", F.unix_date(from_date_key()))
    with_min_max = with_rolling_min_max(
        with_epoch_day, "ticker", "day", 365, "close_price"
    )
    return with_min_max.selectExpr(
        "ticker",
        "date_key",
        f"volatility_{length}",
        "highest AS high_52w",
        "lowest AS low_52w",
    )


def max_drawdown(series: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    peaks = series.selectExpr(
        "ticker", "date_key", f"{_CLOSE_CENTS_SQL} AS cents"
    ).selectExpr(
        "*",
        f"max(struct(cents, -date_key AS negated_date)) OVER ({TICKER_CUMULATIVE_WINDOW}) AS peak",
    )
    troughs = peaks.selectExpr(
        "*",
        "min(struct(cents / peak.cents AS kept, date_key, peak)) OVER (PARTITION BY ticker) AS trough",
    )
    is_recovered_sql = "date_key > trough.date_key AND cents >= trough.peak.cents"
    return troughs.groupBy("ticker").agg(
        F.expr("1 - min(trough.kept) AS max_drawdown"),
        F.expr(
            "min(if(trough.kept < 1, -trough.peak.negated_date, NULL)) AS peak_date_key"
        ),
        F.expr("min(if(trough.kept < 1, trough.date_key, NULL)) AS trough_date_key"),
        F.expr(
            f"min(if(trough.kept < 1 AND {is_recovered_sql}, date_key, NULL)) AS recovery_date_key"
        ),
    )


def _exponential_moving_averages(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute the EMA of each series in ``values``, delimited by ``offsets``. Each step is vectorised across series."""
    averages = values.copy()
    indices = offsets[:-1] + 1
    end_offsets = offsets[1:]
    while (is_active := indices < end_offsets).any():
        indices = indices[is_active]
        end_offsets = end_offsets[is_active]
        averages[indices] = averages[indices - 1] + 2 / (length + 1) * (
            values[indices] - averages[indices - 1]
        )
        indices = indices + 1
    return averages


def macd(
    series: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, the MACD line and the signal line over each ticker's full history.

    An EMA is recursive, which window functions cannot express. Each ticker's closes (at most one per
    calendar day) are therefore passed to NumPy as one array, with thousands of tickers per batch.
    """
    output_columns = [f"ema_{fast}", f"ema_{slow}", "macd", "signal"]

    @F.arrow_udf(
        f"array<struct<date_key int, {', '.join(f'{name} double' for name in output_columns)}>>"
    )
    def compute_macd(dates: pa.Array, closes: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(closes.value_lengths().to_numpy()))
        fast_ema, slow_ema = (
            _exponential_moving_averages(closes.flatten().to_numpy(), offsets, n)
            for n in (fast, slow)
        )
        indicators = [
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            _exponential_moving_averages(fast_ema - slow_ema, offsets, signal),
        ]
        rows = pa.StructArray.from_arrays(
            [dates.flatten(), *map(pa.array, indicators)], ["date_key", *output_columns]
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    price_histories = series.groupBy("ticker").agg(
        F.expr(
            "sort_array(collect_list(struct(date_key, double(close_price) AS close))) AS history"
        )
    )
    macd_by_ticker = price_histories.select(
        "ticker", compute_macd("history.date_key", "history.close").alias("lines")
    )
    return macd_by_ticker.selectExpr("ticker", "inline_outer(lines)")
