"""Test the models against brute-force results, held-out data and synthetic ground truth."""

from __future__ import annotations

import logging
import tracemalloc
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_rows,
    sample_data_dir,
    collect_sorted_rows,
    make_table_df,
)
from tickmart.functions.finance import STATEMENT_RATIOS
from tickmart.models import anomalies, peers, regressions
from tickmart.models.factors import fit_factor_model
from tickmart.operators.regression import fit_least_squares
from tickmart.schema import DIM_COMPANY, FACT_DAILY_STOCK, FACT_FINANCIALS, PRICE_FEED
from tickmart.sources.dataset import read_tables
from tickmart.sources.payloads import QUOTE_PRICE_COLUMNS


@pytest.mark.parametrize("margins", [[1], [1, 7], [0, 1, 1]])
def test_one_cluster_per_distinct_point_when_fewer_points_than_clusters(spark, margins):
    companies_df = make_table_df(
        spark, DIM_COMPANY, [{"is_current": True}] * len(margins)
    )
    statements = [
        {
            "company_key": key,
            "date_key": 20260331,
            **dict.fromkeys(STATEMENT_RATIOS, margin),
        }
        for key, margin in enumerate(margins, start=1)
    ]
    clusters_df = peers.peer_clusters(
        make_table_df(spark, FACT_FINANCIALS, statements), companies_df
    )
    num_distinct = len({min(margin, 1) for margin in margins})
    assert collect_rows(
        clusters_df, "count(*)", "count(DISTINCT cluster)", "max(distance)"
    ) == [(len(margins), num_distinct, 0)]


def test_classifier_beats_majority_baseline_without_label_leakage(spark, caplog):
    caplog.set_level(logging.INFO, "tickmart")
    financials_df, companies_df = read_tables(
        spark, sample_data_dir("sf0.1"), FACT_FINANCIALS, DIM_COMPANY
    )
    masked_df = companies_df.withColumn(
        "sector", F.expr("if(company_key % 5 = 0 AND sector != '', 'Hidden', sector)")
    )
    predictions = (
        peers.classify_sectors(financials_df, masked_df)
        .drop("sector")
        .join(companies_df, "company_key")
        .toPandas()
    )
    test_set = predictions[predictions["role"] == "test"]
    accuracy = (test_set["predicted_sector"] == test_set["sector"]).mean()
    assert accuracy >= test_set["sector"].value_counts(normalize=True).max() + 0.2
    assert set(predictions["predicted_sector"]) <= set(
        predictions["sector"][predictions["role"] == "train"]
    )
    assert set(predictions["role"]) == {"train", "test", "unlabelled"}
    assert f"accuracy on {len(test_set)} held-out" in caplog.text


@pytest.mark.parametrize("sector", [None, "Only"])
def test_classifier_handles_null_features_and_fewer_than_two_classes(spark, sector):
    companies_df = make_table_df(
        spark,
        DIM_COMPANY,
        [{"sector": label, "is_current": True} for label in (sector, "")],
    )
    financials_df = make_table_df(
        spark,
        FACT_FINANCIALS,
        [{"company_key": key, "date_key": 20260331} for key in (1, 2)],
    )
    assert (
        collect_rows(
            peers.classify_sectors(financials_df, companies_df), "predicted_sector"
        )
        == [(sector,)] * 2
    )


def test_range_forecast_beats_naive_baseline_without_lookahead(spark):
    data_dir = sample_data_dir("sf0.01")
    prices_df, companies_df = read_tables(
        spark, data_dir, FACT_DAILY_STOCK, DIM_COMPANY
    )
    forecasts_df = regressions.range_forecast(prices_df, companies_df)
    mae_exprs = [
        "avg(abs(predicted_range - actual_range))",
        "avg(abs(naive_range - actual_range))",
    ]
    [(model_mae, naive_mae)] = collect_rows(forecasts_df, *mae_exprs)
    assert model_mae <= 0.95 * naive_mae
    perturbed_df = prices_df.withColumn(
        "high_price", F.expr("if(date_key >= 20260302, high_price * 2, high_price)")
    )
    original_df = forecasts_df.where("date_key <= 20260302").select(
        "ticker", "date_key", "predicted_range"
    )
    joined_df = original_df.join(
        regressions.range_forecast(perturbed_df, companies_df).select(
            *original_df.columns
        ),
        ["ticker", "date_key"],
    )
    assert all(
        before == pytest.approx(after) for *_, before, after in collect_rows(joined_df)
    )


def test_factor_model_recovers_synthetic_factors_from_unequal_length_histories(spark):
    rng = np.random.default_rng(0)
    num_tickers = 90
    num_days = 120
    factors = rng.normal(0, [0.02, 0.01], (num_days, 2))
    exposures = np.column_stack(
        [rng.uniform(0.5, 1.5, num_tickers), rng.normal(0, 1, num_tickers)]
    )
    closes = 1000 * np.cumprod(
        1 + exposures @ factors.T + rng.normal(0, 0.003, (num_tickers, num_days)),
        axis=1,
    )
    date_keys = [
        int(f"{date(2025, 1, 1) + timedelta(day):%Y%m%d}") for day in range(num_days)
    ]
    facts = [
        {
            "company_key": ticker + 1,
            "date_key": date_keys[day],
            "close_price": round(closes[ticker, day], 2),
        }
        for ticker in range(num_tickers)
        for day in range(ticker % 3 * 35, num_days)
    ]
    companies_df = make_table_df(
        spark,
        DIM_COMPANY,
        [{"ticker": f"T{ticker:02d}"} for ticker in range(num_tickers)],
    )
    model = fit_factor_model(
        make_table_df(spark, FACT_DAILY_STOCK, facts), companies_df, count=2
    )
    fitted_exposures = model.exposures.toPandas().sort_values("ticker")
    factor_returns = (
        model.factor_returns.toPandas()
        .sort_values("date_key")[["factor_1", "factor_2"]]
        .to_numpy()
    )
    systematic_returns = (
        fitted_exposures[["exposure_1", "exposure_2"]].to_numpy() @ factor_returns.T
    )
    assert (
        np.corrcoef(systematic_returns.ravel(), (exposures @ factors[1:].T).ravel())[
            0, 1
        ]
        > 0.99
    )
    assert np.corrcoef(factor_returns[:, 0], factors[1:, 0])[0, 1] > 0.95
    assert fitted_exposures["explained_share"].median() > 0.9
    assert fitted_exposures["specific_volatility"].median() == pytest.approx(
        0.003, rel=0.2
    )


def test_factor_model_task_memory_is_bounded_for_large_batches(spark, monkeypatch):
    num_tickers = 300
    num_days = 1000
    memory_peaks = []
    companies_df = spark.range(num_tickers).selectExpr(
        "id AS company_key", "string(id) AS ticker"
    )
    prices_df = spark.range(num_tickers * num_days).selectExpr(
        "id AS stock_fact_key",
        f"id div {num_days} AS company_key",
        f"id % {num_days} AS date_key",
        "9 + id % 7 AS close_price",
    )

    def map_in_single_batch(df, func, schema):
        batches = df.toArrow().combine_chunks().to_batches()
        tracemalloc.start()
        results = list(func(iter(batches)))
        memory_peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return spark.createDataFrame(pa.Table.from_batches(results), schema)

    monkeypatch.setattr(type(prices_df), "mapInArrow", map_in_single_batch)
    exposures_df = fit_factor_model(prices_df, companies_df, passes=1).exposures
    assert len(memory_peaks) == 2 and max(memory_peaks) < 30e6
    assert collect_sorted_rows(exposures_df, "int(ticker)", "observations") == [
        (ticker, num_days - 1) for ticker in range(num_tickers)
    ]

    monkeypatch.setattr(
        "tickmart.models.factors._RETURNS_AT_ONCE", num_tickers * num_days
    )
    columns = ["int(ticker)", *exposures_df.columns[1:]]
    unchunked_rows = collect_sorted_rows(
        fit_factor_model(prices_df, companies_df, passes=1).exposures, *columns
    )
    assert collect_sorted_rows(exposures_df, *columns) == [
        pytest.approx(row, rel=1e-6, abs=1e-9) for row in unchunked_rows
    ]


def test_anomaly_scores_detect_injected_feed_errors(spark):
    data_dir = sample_data_dir("sf0.01")
    lines_df, prices_df, companies_df = read_tables(
        spark, data_dir, PRICE_FEED.landing, FACT_DAILY_STOCK, DIM_COMPANY
    )
    # Each error is injected into one line in fifty: (expected reason, multiplier, affected columns).
    injected_errors = [
        ("price", 100, [*QUOTE_PRICE_COLUMNS, "market_cap"]),
        ("volume", 10**4, ["volume"]),
        ("shares", 100, ["market_cap"]),
        ("price_not_positive", -1, ["close_price"]),
        ("high_below_low", 0.5, ["high_price"]),
        ("outside_range", 100, ["open_price"]),
        ("volume_not_positive", 0, ["volume"]),
        ("market_cap_not_positive", 0, ["market_cap"]),
    ]
    for remainder, (_, multiplier, columns) in enumerate(injected_errors):
        for column in columns:
            corrupted_expr = f"string(try_cast(try_cast({column} AS double) * {multiplier} AS {FACT_DAILY_STOCK.types[column]}))"
            lines_df = lines_df.withColumn(
                column,
                F.expr(f"if(line_id % 50 = {remainder}, {corrupted_expr}, {column})"),
            )
    lines_df = lines_df.withColumn(
        "daily_return",
        F.expr(f"if(line_id % 50 = {len(injected_errors)}, '0.9', daily_return)"),
    )
    scores = anomalies.score_price_lines(lines_df, prices_df, companies_df).toPandas()
    assert sorted(scores["line_id"]) == [
        line_id for (line_id,) in collect_sorted_rows(lines_df, "line_id")
    ]
    assert scores["anomaly_score"].notna().all()
    by_error_type = scores[scores["has_history"]].groupby(
        (scores["line_id"] % 50).clip(upper=len(injected_errors) + 1)
    )
    assert list(by_error_type["is_suspect"].mean())[:-1] == pytest.approx(
        [1] * (len(injected_errors) + 1), abs=0.05
    )
    most_common_reasons = list(
        by_error_type["reason"].agg(lambda reasons: reasons.mode()[0])
    )
    assert most_common_reasons[:-1] == [
        *(reason for reason, *_ in injected_errors),
        "stated_return",
    ]
    clean = scores[
        (scores["line_id"] % 50 > len(injected_errors))
        & (scores["anomaly_score"] != anomalies.MAX_ANOMALY_SCORE)
    ]
    assert len(clean) > 0.7 * len(scores) and clean["is_suspect"].mean() < 0.03
    assert clean["price_score"][~clean["has_history"]].notna().mean() > 0.9


def test_ridge_shrinkage_decreases_with_row_count(spark):
    df = (
        spark.range(1000)
        .selectExpr("id", "double(id % 2 * 2 - 1) AS x")
        .withColumn("y", F.expr("3 + 2 * x"))
    )
    fits = [
        fit_least_squares(df.where(f"id < {num_rows}"), ["x"], "y", penalty=10)
        for num_rows in (0, 10, 990)
    ]
    assert [fit.intercept for fit in fits] == pytest.approx([0, 1.5, 2.97])
    assert [fit.slopes["x"] for fit in fits] == pytest.approx([0, 1, 1.98])
