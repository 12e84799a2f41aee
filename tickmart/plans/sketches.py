"""Approximate aggregations using mergeable sketches, which need a single pass and a fixed-size shuffle per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.dates import utc_date

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_feed_coverage(price_feed: DataFrame) -> DataFrame:
    """Estimate the distinct tickers and cumulative distinct quotes per received date."""
    cumulative_window = "ORDER BY received_date ROWS UNBOUNDED PRECEDING"
    return (
        price_feed.filter("ticker != '' AND trade_date != ''")
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(ticker, {_HLL_BITS})) AS tickers"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64(ticker, trade_date), {_HLL_BITS}) AS pairs"
            ),
        )
        .selectExpr(
            "* EXCEPT (pairs)",
            f"hll_sketch_estimate(hll_union_agg(pairs) OVER ({cumulative_window})) AS pairs_so_far",
        )
    )


def estimate_heavy_hitters(
    price_feed: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Return the tickers estimated to account for at least ``min_share`` of the rows received on each date.

    The sketch tracks enough tickers to keep the error of every count within a tenth of that share.
    """
    top_k_sql = f"approx_top_k(ticker, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)}) AS leaders"
    return (
        price_feed.filter("ticker != ''")
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(F.expr("count(*) AS day_lines"), F.expr(top_k_sql))
        .selectExpr(
            "received_date", "inline(leaders) AS (ticker, estimated_lines)", "day_lines"
        )
        .filter(f"estimated_lines >= {min_share} * day_lines")
    )


def estimate_return_quantiles(
    prices: DataFrame, companies: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate tail and median daily returns per sector and year, with a rank error of at most ``1 / accuracy``."""
    probabilities = ", ".join(f"{probability}D" for probability in _QUANTILES.values())
    return (
        prices.filter("daily_return IS NOT NULL")
        .join(companies, "company_key")
        .groupBy("sector", F.expr("int(date_key div 10000) AS year"))
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(
                f"percentile_approx(daily_return, array({probabilities}), {accuracy}) AS quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *[f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)],
        )
    )
