"""Peer search, clustering and sector classification based on each company's latest financial statement."""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.finance import STATEMENT_RATIOS, ratio_or_null
from tickmart.operators.materialize import materialize, materialize_measured
from tickmart.operators.neighbours import nearest_neighbours
from tickmart.plans.star import get_latest_statements
from tickmart.schema import FACT_FINANCIALS

log = logging.getLogger(__name__)

# Sector classifier features in addition to the reported ratios, as (numerator, denominator) pairs.
_STRUCTURE_RATIOS = [
    ("gross_profit", "revenue"),
    ("operating_income", "revenue"),
    ("rnd_expense", "revenue"),
    ("free_cash_flow", "revenue"),
    ("revenue", "total_assets"),
    ("total_liabilities", "total_assets"),
]

# Imputed for missing features. It is below all real values, so a tree can isolate it with one split.
_MISSING_SENTINEL = -1e9
_HOLDOUT_STRIDE = 5


def build_profitability_features(
    financials: DataFrame, companies: DataFrame
) -> DataFrame:
    """Build each current company's feature array ``point`` from its latest margins and returns, clipped to [-1, 1]."""
    ratios = list(STATEMENT_RATIOS)
    features_sql = ", ".join(
        f"least(greatest(double({ratio}), -1), 1)" for ratio in ratios
    )
    complete_statements = get_latest_statements(financials, companies, ratios).dropna(
        subset=ratios
    )
    return complete_statements.selectExpr(
        "company_key", "ticker", f"array({features_sql}) AS point"
    )


def nearest_peers(
    financials: DataFrame, companies: DataFrame, num_peers: int = 5
) -> DataFrame:
    """Return each company's ``num_peers`` nearest neighbours by margins and returns."""
    points = materialize(
        build_profitability_features(financials, companies)
    ).withColumnRenamed("company_key", "id")
    return nearest_neighbours(points, num_peers).selectExpr(
        "id AS company_key",
        "position",
        "ticker",
        "neighbour_id AS peer_company_key",
        "distance",
    )


def peer_clusters(
    financials: DataFrame, companies: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster companies by margins and returns with k-means, and compute each one's distance to its centroid."""
    points = materialize(build_profitability_features(financials, companies))
    num_distinct = points.select("point").distinct().count()
    if num_distinct < 2:
        return points.selectExpr(
            "company_key", "ticker", "0 AS cluster", "0D AS distance"
        )
    vectors = points.withColumn("features", array_to_vector("point"))
    # MLlib fails unless its random initialisation finds k distinct points, so run one init step per cluster.
    init_params = {
        "k": min(num_clusters, num_distinct),
        "initSteps": num_clusters,
        "seed": seed,
    }
    model = KMeans(**init_params, maxIter=50, tol=0.005, predictionCol="cluster").fit(
        vectors
    )
    assignments = model.transform(vectors)
    dims = range(len(STATEMENT_RATIOS))
    centroids = assignments.groupBy("cluster").agg(
        *[F.expr(f"avg(point[{dim}]) AS mean_{dim}") for dim in dims]
    )
    squared_distance = " + ".join(f"pow(point[{dim}] - mean_{dim}, 2)" for dim in dims)
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "company_key", "ticker", "cluster", f"sqrt({squared_distance}) AS distance"
    )


def classify_sectors(
    financials: DataFrame, companies: DataFrame, seed: int = 1
) -> DataFrame:
    """Predict each company's sector with a random forest, using only its latest statement.

    About one in five labelled companies is held out as a test set, and the test accuracy is logged.
    """
    features = [F.expr(f"double({ratio})") for ratio in STATEMENT_RATIOS]
    features += [ratio_or_null(*operands) for operands in _STRUCTURE_RATIOS]
    split_sql = f"""CASE WHEN coalesce(sector, '') = '' THEN 'unlabelled'
        WHEN company_key % {_HOLDOUT_STRIDE} = 0 THEN 'test' ELSE 'train' END"""
    dataset, label_bounds = materialize_measured(
        get_latest_statements(
            financials, companies, FACT_FINANCIALS.measures, ["sector"]
        )
        .withColumn("measures", F.array(*features))
        .selectExpr(
            "company_key",
            "ticker",
            "sector",
            f"{split_sql} AS role",
            f"transform(measures, measure -> coalesce(measure, {_MISSING_SENTINEL}D)) AS measures",
        ),
        lowest="min(if(role = 'train', sector, NULL))",
        highest="max(if(role = 'train', sector, NULL))",
    )
    if label_bounds["lowest"] == label_bounds["highest"]:
        predictions = dataset.withColumn(
            "predicted_sector", F.lit(label_bounds["lowest"]).cast("string")
        )
    else:
        vectors = dataset.withColumn("features", array_to_vector("measures"))
        train_df = vectors.filter("role = 'train'")
        indexer = StringIndexer(inputCol="sector", outputCol="label").fit(train_df)
        model = RandomForestClassifier(numTrees=20, maxDepth=7, seed=seed).fit(
            indexer.transform(train_df)
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_sector", labels=indexer.labels
        )
        predictions = label_decoder.transform(model.transform(vectors))
    predictions, metrics = materialize_measured(
        predictions.select(
            "company_key", "ticker", "sector", "role", "predicted_sector"
        ),
        tested="count(if(role = 'test', 1, NULL))",
        accuracy="avg(if(role = 'test', int(predicted_sector <=> sector), NULL))",
    )
    log.info("Sector accuracy on %(tested)d held-out companies: %(accuracy)s", metrics)
    return predictions
