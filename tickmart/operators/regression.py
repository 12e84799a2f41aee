"""Least-squares linear regression computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: the intercept, a slope per feature column, and the training row count."""

    intercept: float
    slopes: dict[str, float]
    row_count: int

    @property
    def prediction(self) -> str:
        """SQL expression for the predicted value."""
        return " + ".join(
            [
                f"{self.intercept!r}D",
                *[f"{slope!r}D * {name}" for name, slope in self.slopes.items()],
            ]
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, penalty: float = 0.0
) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept. None of these columns may contain nulls.

    The ridge ``penalty`` shrinks the slopes and the intercept towards 0, more strongly when there are fewer rows.
    Constant or collinear features are allowed: the fitted values are unique even when the slopes are not.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means_sql = ", ".join(f"coalesce(avg({column}), 0)" for column in columns)
    covariances_sql = ", ".join(
        f"coalesce(covar_pop({columns[row]}, {columns[column]}), 0)"
        for row, column in index_pairs
    )
    row_count, means, covariances = df.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covariances_sql})"
    ).first()
    cov_matrix = np.zeros((len(columns), len(columns)))
    for (row, column), covariance in zip(index_pairs, covariances):
        cov_matrix[row, column] = cov_matrix[column, row] = covariance
    ridge = penalty / max(row_count, 1)
    slopes = (
        np.linalg.pinv(
            cov_matrix[:-1, :-1] + ridge * np.eye(len(features)), 1e-12, hermitian=True
        )
        @ cov_matrix[:-1, -1]
    )
    intercept = (means[-1] - slopes @ means[:-1]) / (1 + ridge)
    return LinearFit(float(intercept), dict(zip(features, slopes.tolist())), row_count)
