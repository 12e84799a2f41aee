"""A statistical factor model of daily returns.

A ticker's return is its exposures times the day's factor returns, plus idiosyncratic noise. Tickers cover
very different dates, so this is probabilistic factor analysis with missing values, fitted by
expectation-maximisation (Tipping and Bishop, 1999). Each iteration fits the tickers in parallel and aggregates
sufficient statistics per day. Only those are collected to the driver, so their size is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.operators.materialize import materialize
from tickmart.plans.star import price_series, with_returns

# Returns above this magnitude are progressively down-weighted, so a single bad price cannot become a factor.
_LARGE_RETURN = 0.25
# Prior variance and its weight in days. Shrinking towards it keeps short histories from being overweighted.
_TYPICAL_VARIANCE, _TYPICAL_DAYS = 0.02**2, 3
# Fitting needs a few hundred bytes of memory per return, so each task processes chunks of about this size.
_RETURNS_AT_ONCE = 2**16


@dataclass(frozen=True)
class FactorModel:
    """A fitted factor model, with one row per ticker in ``exposures`` and one per day in ``factor_returns``.

    The first factor explains the most variance, and is the market factor if there is one. Each factor is scaled
    so that its exposures have a mean square of 1, and its sign is chosen so that their mean is positive.
    """

    exposures: DataFrame
    factor_returns: DataFrame


class _TickerFit:
    """Posterior exposures for one batch of tickers, given the factor returns (the E-step)."""

    def __init__(self, batch: pa.RecordBatch, days: np.ndarray, factors: np.ndarray):
        self.lengths = batch["returns"].value_lengths().to_numpy()
        self.returns = batch["returns"].flatten().to_numpy()
        self.day = np.searchsorted(days, batch["days"].flatten().to_numpy())
        self.ticker = np.repeat(np.arange(len(self.lengths)), self.lengths)
        aligned_factors = factors[self.day]
        robust_weights = (
            _LARGE_RETURN / np.maximum(np.abs(self.returns), _LARGE_RETURN)
        ) ** 2
        sum_squares = (
            self.per_ticker(robust_weights * self.returns**2)
            + _TYPICAL_DAYS * _TYPICAL_VARIANCE
        )
        # Use inverse-variance weighting, because volatile tickers carry less information about the factors.
        self.weights = (
            robust_weights * ((self.lengths + _TYPICAL_DAYS) / sum_squares)[self.ticker]
        )
        weighted_factors = aligned_factors * self.weights[:, None]
        precision = self.per_ticker(
            weighted_factors[:, :, None] * aligned_factors[:, None, :]
        )
        covariance = np.linalg.inv(precision + np.eye(factors.shape[1]))
        cross_products = self.per_ticker(weighted_factors * self.returns[:, None])
        self.exposures = np.einsum("tij,tj->ti", covariance, cross_products)
        self.second_moments = (
            covariance + self.exposures[:, :, None] * self.exposures[:, None, :]
        )
        self.residuals = self.returns - (
            aligned_factors * self.exposures[self.ticker]
        ).sum(axis=1)

    def per_ticker(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole ticker histories, exceeding ``_RETURNS_AT_ONCE`` by less than one history."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["returns"].value_lengths().to_numpy()) // _RETURNS_AT_ONCE
        )
        _, offsets, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, offsets, sizes)


def _daily_sufficient_stats(
    histories: DataFrame, days: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the per-day sufficient statistics needed to update the factor returns.

    These are weighted sums over tickers of the exposures' second moments, the exposures, 1, and exposure times return.
    """
    num_factors = factors.shape[1]
    stat_widths = [num_factors * num_factors, num_factors, 1, num_factors]
    sum_cols = [f"sum_{i}" for i in range(sum(stat_widths))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(sum_cols), len(days)))
        for batch in _split_batches(batches):
            fit = _TickerFit(batch, days, factors)
            weights = fit.weights
            stats = [
                *fit.second_moments.reshape(-1, num_factors * num_factors).T,
                *fit.exposures.T,
                np.ones(len(fit.lengths)),
            ]
            terms = [(term, weights) for term in stats] + [
                (term, weights * fit.returns) for term in fit.exposures.T
            ]
            sums += [
                np.bincount(fit.day, term[fit.ticker] * scale, len(days))
                for term, scale in terms
            ]
        yield pa.record_batch([np.arange(len(days)), *sums], ["day", *sum_cols])

    schema = ", ".join(["day bigint", *[f"{name} double" for name in sum_cols]])
    totals = (
        histories.mapInArrow(aggregate_partition, schema)
        .groupBy("day")
        .sum(*sum_cols)
        .toArrow()
        .sort_by("day")
    )
    moments, *other_stats = np.split(
        np.column_stack(totals.columns[1:]), np.cumsum(stat_widths[:-1]), axis=1
    )
    return moments.reshape(-1, num_factors, num_factors), *other_stats


def _update_factor_returns(
    histories: DataFrame, days: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Run one EM iteration: solve for each day's factor returns, then normalise their scale, rotation and sign."""
    moments, exposures, weights, cross_products = _daily_sufficient_stats(
        histories, days, factors
    )
    # Regularisation keeps factor returns within a plausible range on days with few tickers.
    ridge_penalty = np.eye(factors.shape[1]) / _LARGE_RETURN**2
    raw_factors = np.linalg.solve(moments + ridge_penalty, cross_products[:, :, None])[
        :, :, 0
    ]
    scaling = np.linalg.cholesky(moments.sum(axis=0) / weights.sum())
    scaled_factors = raw_factors @ scaling
    rotation = np.linalg.eigh(scaled_factors.T @ (scaled_factors * weights))[1][:, ::-1]
    mean_exposures = np.linalg.solve(scaling @ rotation, exposures.sum(axis=0))
    return scaled_factors @ rotation * np.where(mean_exposures < 0, -1, 1)


def fit_factor_model(
    prices: DataFrame,
    companies: DataFrame,
    count: int = 3,
    passes: int = 8,
    seed: int = 1,
) -> FactorModel:
    """Fit ``count`` factors to all returns. The shorter a ticker's history, the more its exposures shrink towards 0.

    ``explained_share`` is the fraction of a ticker's squared returns explained by the factors, and
    ``specific_volatility`` is the root mean square of its daily residuals.
    """
    histories = materialize(
        with_returns(price_series(prices, companies))
        .filter("close_return IS NOT NULL")
        .selectExpr("ticker", "date_key", "close_return AS move")
        .groupBy("ticker")
        .agg(F.expr("collect_list(struct(date_key, move)) AS history"))
        .selectExpr("ticker", "history.date_key AS days", "history.move AS returns")
    )
    by_date = histories.selectExpr("inline(arrays_zip(days, returns))").groupBy("days")
    market_returns = by_date.agg(
        F.expr(f"avg({_LARGE_RETURN} * tanh(returns / {_LARGE_RETURN}))")
    )
    days, initial_factor = (
        column.to_numpy() for column in market_returns.toArrow().sort_by("days").columns
    )
    factors = np.column_stack(
        [
            initial_factor,
            np.random.default_rng(seed).normal(0, 0.005, (len(days), count - 1)),
        ]
    )
    for _ in range(passes if len(days) else 0):
        factors = _update_factor_returns(histories, days, factors)
    factor_ids = range(1, count + 1)

    def compute_exposures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            fit = _TickerFit(batch, days, factors)
            total_ss = fit.per_ticker(fit.returns**2)
            residual_ss = fit.per_ticker(fit.residuals**2)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "observations": fit.lengths.astype(np.int64),
                    **{f"exposure_{i}": fit.exposures[:, i - 1] for i in factor_ids},
                    "explained_share": (total_ss - residual_ss)
                    / np.where(total_ss > 0, total_ss, 1),
                    "specific_volatility": np.sqrt(residual_ss / fit.lengths),
                }
            )

    metric_cols = [
        *[f"exposure_{i}" for i in factor_ids],
        "explained_share",
        "specific_volatility",
    ]
    schema = f"ticker string, observations bigint, {', '.join(f'{name} double' for name in metric_cols)}"
    factor_table = pa.table(
        {"date_key": days, **{f"factor_{i}": factors[:, i - 1] for i in factor_ids}}
    )
    return FactorModel(
        histories.mapInArrow(compute_exposures, schema),
        prices.sparkSession.createDataFrame(factor_table),
    )
