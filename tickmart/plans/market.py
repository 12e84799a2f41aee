"""Market-wide analytics across tickers: breadth, indexes, concentration, turnover and correlations.

A single day or sector can hold a large share of all rows, so neither is used as a window partition key over
ticker-level data. They are reduced with partial aggregations and top-k selections that start before the shuffle.
Anything broadcast or sorted in a single task here has at most a fixed number of rows per calendar day.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.finance import to_trillions, market_cap_tier
from tickmart.operators.intervals import count_leading_matches
from tickmart.operators.joins import join_group_stats, skew_aware_join
from tickmart.operators.materialize import materialize, materialize_to_parquet
from tickmart.operators.selection import first_per_key, last_per_key, top_per_key
from tickmart.plans.history import issuer_groups
from tickmart.plans.star import (
    TICKER_WINDOW,
    deduplicate_by_ticker_and_day,
    get_market_cap_series,
    get_current_versions,
    get_latest_snapshot,
    price_series,
    with_returns,
)

# A return series whose range is within this tolerance is treated as constant.
FLAT_TOLERANCE = 1e-9

_TICKERS_PER_BLOCK = 100


def price_gaps(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Find each run of missing trading days after a ticker's first price, flagging ongoing gaps as stale."""
    market_days = (
        prices.select("date_key")
        .distinct()
        .selectExpr(
            "date_key",
            "row_number() OVER (ORDER BY date_key) AS day_no",
            "lag(date_key) OVER (ORDER BY date_key) AS day_before",
            "lead(date_key) OVER (ORDER BY date_key) AS day_after",
            "count(*) OVER () AS market_days",
            "max(date_key) OVER () AS newest_day",
        )
    )
    ticker_days = (
        prices.join(companies, "company_key").select("ticker", "date_key").distinct()
    )
    return (
        ticker_days.join(F.broadcast(market_days), "date_key")
        .selectExpr(
            "ticker",
            "day_after AS from_date_key",
            f"coalesce(lead(day_before) OVER ({TICKER_WINDOW}), newest_day) AS to_date_key",
            f"coalesce(lead(day_no) OVER ({TICKER_WINDOW}) - 1, market_days) - day_no AS missing_days",
            f"lead(day_no) OVER ({TICKER_WINDOW}) IS NULL AS is_stale",
        )
        .where("missing_days > 0")
    )


def top_movers(prices: DataFrame, companies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by stored open-to-close return."""
    valid_prices = prices.where("close_price > 0 AND daily_return IS NOT NULL")
    movers = (
        deduplicate_by_ticker_and_day(
            valid_prices, companies, "stock_fact_key", ["sector", "daily_return"]
        )
        .where("daily_return != 0")
        .selectExpr("*", "if(daily_return > 0, 'gainer', 'loser') AS side")
    )
    ranked_movers = top_per_key(
        movers, ["date_key", "side"], "abs(daily_return) DESC, ticker", top_n
    )
    return ranked_movers.select(
        "date_key", "side", "position", "ticker", "sector", "daily_return"
    )


def market_breadth(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Count daily advancers, decliners, unchanged tickers and all-time highs, and compute the advance-decline line."""
    prior_high_sql = f"max(close_price) OVER ({TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        price_series(prices, companies)
        .selectExpr(
            "*",
            f"lag(close_price) OVER ({TICKER_WINDOW}) AS previous",
            f"{prior_high_sql} AS high",
        )
        .groupBy("date_key")
        .agg(
            F.expr("count_if(close_price > previous) AS advancers"),
            F.expr("count_if(close_price < previous) AS decliners"),
            F.expr("count_if(close_price = previous) AS unchanged"),
            F.expr("count_if(close_price > high) AS new_highs"),
        )
        .selectExpr(
            "*",
            "sum(advancers - decliners) OVER (ORDER BY date_key) AS advance_decline_line",
        )
    )


def weighted_returns(returns: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``star.with_returns`` output by ``keys`` into a ``members`` count and cap-weighted ``index_return``."""
    return (
        returns.where("weight > 0")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS members"),
            F.expr("sum(close_return * weight) / sum(weight) AS index_return"),
        )
    )


def sector_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute a daily price index per sector with base 100, weighted by the previous day's market caps."""
    returns = with_returns(price_series(prices, companies, "market_cap", "sector"))
    cumulative_window = Window.partitionBy("sector").orderBy("date_key")
    index_level = F.product(F.expr("1 + index_return")).over(cumulative_window) * 100
    return weighted_returns(returns, "sector", "date_key").withColumn(
        "index_level", index_level
    )


def _aggregate_daily_sector_caps(caps: DataFrame, top_n: int) -> DataFrame:
    """Aggregate market caps per day and sector: count, sum, sum of squares and an array of the ``top_n`` largest."""
    keys = ["date_key", "sector"]
    totals = caps.groupBy(*keys).agg(
        F.expr("count(*) AS companies"),
        F.expr("sum(market_cap) AS total"),
        F.expr("sum(pow(market_cap, 2)) AS squares"),
    )
    top_caps = (
        top_per_key(caps, keys, "market_cap DESC", top_n)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(market_cap), false) AS leaders"))
    )
    return join_group_stats(totals, top_caps, keys)


def _array_sum_sql(array_sql: str) -> str:
    return f"aggregate({array_sql}, cast(0 AS decimal(28,2)), (so_far, cap) -> cast(so_far + cap AS decimal(28,2)))"


def sector_concentration(
    prices: DataFrame, companies: DataFrame, top_n: int = 5
) -> DataFrame:
    """Compute each sector's daily market share, the share of its ``top_n`` companies and its Herfindahl index."""
    sector_stats = materialize(
        _aggregate_daily_sector_caps(
            get_market_cap_series(prices, companies, "sector"), top_n
        )
    )
    market_totals = sector_stats.groupBy("date_key").agg(
        F.expr("sum(total) AS market_total")
    )
    return sector_stats.join(F.broadcast(market_totals), "date_key").selectExpr(
        "date_key",
        "sector",
        "companies",
        "double(total) / double(market_total) AS market_share",
        f"double({_array_sum_sql('leaders')}) / double(total) AS top{top_n}_share",
        "squares / pow(total, 2) AS hhi",
    )


def capped_index_weights(
    prices: DataFrame, companies: DataFrame, limit: float = 0.1
) -> DataFrame:
    """Compute market cap weights per day and sector, redistributing any weight above ``limit`` to the other companies.

    Iterative redistribution converges to a single scale factor for all uncapped companies. If the m largest
    are capped, that factor is the remaining weight divided by the remaining market cap, and the correct m is
    the one that maximizes it. Only each sector's total and its few largest market caps are therefore needed.
    """
    max_capped = math.floor(1 / limit)
    caps = materialize_to_parquet(get_market_cap_series(prices, companies, "sector"))
    factor_sql = f"(1 - capped * {limit}D) / double(total - {_array_sum_sql('slice(leaders, 1, capped)')})"
    sector_stats = _aggregate_daily_sector_caps(caps, max_capped + 1).selectExpr(
        "date_key",
        "sector",
        "companies",
        "total",
        f"array_max(transform(leaders, (_, capped) -> {factor_sql})) AS factor",
    )
    return join_group_stats(
        caps, sector_stats, ["date_key", "sector"], spread_by="ticker"
    ).selectExpr(
        "date_key",
        "ticker",
        "sector",
        "double(market_cap) / double(total) AS raw_weight",
        f"if(companies > {max_capped}, least({limit}D, factor * market_cap), 1 / companies) AS weight",
    )


def _rank_selected_tickers(
    selected: DataFrame, caps: DataFrame, max_per_day: int
) -> DataFrame:
    """Rank a few ``selected`` tickers per day by market cap (``place``), counting higher-ranked rows to avoid a sort."""
    sort_key = "struct(-market_cap AS smallness, ticker)"
    selected_by_day = caps.join(
        F.broadcast(selected), ["date_key", "ticker"], "left_semi"
    ).groupBy("date_key")
    with_bounds = caps.join(
        F.broadcast(
            selected_by_day.agg(
                F.expr(f"sort_array(collect_list({sort_key})) AS marks")
            )
        ),
        "date_key",
    )
    # Bucket each row under the first selected ticker that does not outrank it; the running count gives the rank.
    return (
        count_leading_matches(
            with_bounds,
            "marks",
            lambda bound: f"{bound} < {sort_key}",
            max_per_day,
            "passed",
        )
        .groupBy("date_key", "passed", F.expr("get(marks, passed).ticker AS ticker"))
        .count()
        .selectExpr(
            "date_key",
            "ticker",
            "sum(count) OVER (PARTITION BY date_key ORDER BY passed) AS place",
        )
    )


def top_rank_turnover(
    prices: DataFrame, companies: DataFrame, top: int = 50
) -> DataFrame:
    """Find the tickers that enter or leave the ``top`` by market cap between consecutive trading days."""
    caps = get_market_cap_series(prices, companies)
    top_tickers = materialize(
        top_per_key(caps, ["date_key"], "market_cap DESC, ticker", top)
    )
    trading_days = top_tickers.where("position = 1").selectExpr(
        "date_key",
        "lag(date_key) OVER (ORDER BY date_key) AS day_before",
        "lead(date_key) OVER (ORDER BY date_key) AS day_after",
    )
    # Emit each rank twice, to compare it with both the previous and the next trading day.
    day_pairs_sql = """stack(2, day_before, date_key, NULL, position, date_key, day_after, position, NULL)
        AS (earlier, later, before, after)"""
    movers = (
        top_tickers.join(F.broadcast(trading_days), "date_key")
        .selectExpr("ticker", day_pairs_sql)
        .groupBy("ticker", "earlier", "later")
        .agg(F.expr("max(before) AS before"), F.expr("max(after) AS after"))
        .where("earlier < later AND (before IS NULL OR after IS NULL)")
        .withColumn("date_key", F.expr("if(before IS NULL, earlier, later)"))
    )
    ranks_outside_top = _rank_selected_tickers(
        movers.select("date_key", "ticker"), caps, 2 * top
    )
    return movers.join(ranks_outside_top, ["date_key", "ticker"], "left").selectExpr(
        "later AS date_key",
        "ticker",
        "if(before IS NULL, 'entered', 'left') AS movement",
        "coalesce(after, place) AS position",
        "coalesce(before, place) AS previous_position",
    )


def tier_migration(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Count ticker transitions between market cap tiers from one quarter end to the next."""
    caps = (
        prices.where("market_cap > 0")
        .join(companies, "company_key")
        .selectExpr(
            "ticker",
            "date_key div 10000 * 4 + (date_key div 100 % 100 - 1) div 3 AS quarter_no",
            "date_key",
            "stock_fact_key",
            "market_cap",
        )
    )
    quarter_end_caps = first_per_key(
        caps, ["ticker", "quarter_no"], "-date_key", "stock_fact_key"
    )
    prior_quarter_window = "PARTITION BY ticker ORDER BY quarter_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        quarter_end_caps.withColumn("to_tier", market_cap_tier("market_cap"))
        .selectExpr(
            "int(quarter_no div 4) AS year",
            "int(quarter_no % 4 + 1) AS quarter",
            f"coalesce(max(to_tier) OVER ({prior_quarter_window}), 'None') AS from_tier",
            "to_tier",
        )
        .groupBy("year", "quarter", "from_tier", "to_tier")
        .agg(F.expr("count(*) AS companies"))
    )


def issuer_sector_caps(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return market cap per sector deduplicated by issuer, alongside the total over all tickers.

    Every share class is quoted with the market cap of the whole company, so a plain sum double-counts it.
    Each issuer is represented by its largest ticker and assigned to that ticker's sector, even if its other
    tickers are in different sectors.
    """
    current_versions = get_current_versions(companies, "ticker", "sector")
    versions = skew_aware_join(
        current_versions, issuer_groups(companies), ["ticker"], "company_key"
    )
    caps = materialize(
        get_latest_snapshot(prices)
        .select("company_key", "market_cap")
        .join(versions, "company_key")
    )
    largest_per_issuer = last_per_key(caps, ["issuer"], "market_cap", "-company_key")
    return (
        largest_per_issuer.selectExpr("sector", "issuer", "market_cap AS issuer_cap")
        .unionByName(
            caps.selectExpr("sector", "market_cap AS ticker_caps"),
            allowMissingColumns=True,
        )
        .groupBy("sector")
        .agg(
            F.expr("count(issuer) AS issuers"),
            to_trillions("sum(issuer_cap)").alias("issuer_market_cap_t"),
            to_trillions("sum(ticker_caps)").alias("total_market_cap_t"),
        )
        .orderBy(F.desc_nulls_last("issuer_market_cap_t"), "sector")
    )


def _correlate_tile(tile: pd.DataFrame, min_observations: int) -> pd.DataFrame:
    """Compute pairwise correlations between two ticker blocks, or within one, over each pair's overlapping days."""
    days = np.unique(np.concatenate(tile["days"].tolist()))
    return_matrix = np.full((len(tile), len(days)), np.nan)
    for row, (ticker_days, returns) in enumerate(zip(tile["days"], tile["returns"])):
        return_matrix[row, np.searchsorted(days, ticker_days)] = returns
    is_observed = ~np.isnan(return_matrix)
    overlap = is_observed.astype(float) @ is_observed.T.astype(float)
    tickers = tile["ticker"].to_numpy()
    blocks = tile["block"].to_numpy()
    pair_mask = (
        (tickers[:, None] < tickers)
        & (blocks[:, None] == tile["partner"].to_numpy())
        & (overlap >= min_observations)
    )
    correlations = np.full(overlap.shape, np.nan)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        other_returns = return_matrix[np.ix_(pair_mask[row], is_observed[row])]
        pairs = np.stack(
            [
                np.where(
                    np.isnan(other_returns),
                    np.nan,
                    return_matrix[row, is_observed[row]],
                ),
                other_returns,
            ]
        )
        has_variance = (
            np.nanmax(pairs, axis=2) - np.nanmin(pairs, axis=2) > FLAT_TOLERANCE
        ).all(axis=0)
        centered = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
        norm_product = np.where(
            has_variance, np.linalg.norm(centered, axis=2).prod(axis=0), np.nan
        )
        correlations[row, pair_mask[row]] = (
            centered.prod(axis=0).sum(axis=1) / norm_product
        ).clip(-1, 1)
    index_a, index_b = np.nonzero(pair_mask)
    return pd.DataFrame(
        {
            "ticker_a": tickers[index_a],
            "ticker_b": tickers[index_b],
            "observations": overlap[pair_mask].astype(np.int64),
            "correlation": correlations[pair_mask],
        }
    )


def return_correlations(
    prices: DataFrame,
    companies: DataFrame,
    top_n: int = 500,
    min_observations: int = 20,
) -> DataFrame:
    """Compute the daily return correlation matrix for the ``top_n`` tickers by market cap on the latest trading day.

    Only those tickers' rows are shuffled. The matrix is split into tiles that tasks compute in NumPy,
    which avoids generating a row per ticker pair and day.
    """
    top_tickers = (
        price_series(get_latest_snapshot(prices), companies, "market_cap")
        .orderBy(F.desc_nulls_last("market_cap"), "ticker")
        .limit(top_n)
    )
    top_versions = companies.join(
        F.broadcast(top_tickers.select("ticker")), "ticker", "left_semi"
    )
    num_blocks = math.ceil(top_n / _TICKERS_PER_BLOCK)
    return (
        with_returns(price_series(prices, top_versions))
        .where("close_return IS NOT NULL")
        .groupBy("ticker")
        .agg(F.expr("collect_list(struct(date_key, close_return)) AS history"))
        .selectExpr(
            "ticker",
            "history.date_key AS days",
            "history.close_return AS returns",
            f"pmod(hash(ticker), {num_blocks}) AS block",
            f"explode(sequence(0, {num_blocks - 1})) AS partner",
        )
        .selectExpr(
            "*",
            f"least(block, partner) * {num_blocks} + greatest(block, partner) AS tile",
        )
        .repartition(num_blocks * (num_blocks + 1) // 2, "tile")
        .groupBy("tile")
        .applyInPandas(
            lambda tile: _correlate_tile(tile, min_observations),
            "ticker_a string, ticker_b string, observations bigint, correlation double",
        )
    )
