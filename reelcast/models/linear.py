"""Standardisation, least squares and ridge regression.

Feature and target moments are computed in a single pass. The scaling and the closed-form solution
for any penalty are derived from them, at a cost that depends only on the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from reelcast.features.tables import TARGET
from reelcast.models.base import PREDICTION_COLUMN, EmptyTrainingSetError
from reelcast.operators.moments import Moments, compute_moments_by_group
from reelcast.sources import files

RIDGE_PENALTY = 1.0

# Eigenvalues below this fraction of the largest are treated as rounding noise: some features,
# such as the three budget tiers, are perfectly collinear.
_ZERO_TOLERANCE = 1e-12


def compute_training_moments(train_df: DataFrame, features: Sequence[str]) -> Moments:
    """Compute the moments of the features and the target, with the target last."""
    moments = compute_moments_by_group(train_df, [*features, TARGET], lit(0))
    if not moments:
        raise EmptyTrainingSetError()
    return moments[0]


@dataclass(frozen=True)
class Scaler:
    """Standardises features by training mean and population standard deviation. Constant features get a scale of 1."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, features: Sequence[str], moments: Moments) -> Scaler:
        """Fit the scaler from the output of :func:`compute_training_moments`."""
        is_nonconstant = moments.low < moments.high
        means = np.where(is_nonconstant, moments.mean, moments.low)
        scales = np.where(
            is_nonconstant, np.sqrt(np.diag(moments.comoment) / moments.count), 1.0
        )
        return cls(
            tuple(features), tuple(means[:-1].tolist()), tuple(scales[:-1].tolist())
        )

    def scaled_sql(self) -> list[str]:
        """Return one SQL expression per feature. Strings are much faster to build than hundreds of Column objects."""
        return [
            f"((`{name}` - {mean!r}D) / {scale!r}D)"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardised value."""
        return df.withColumns(
            {name: expr(sql) for name, sql in zip(self.features, self.scaled_sql())}
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaling parameters and feature list."""
        files.write_json(spark, f"{model_dir}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scaler:
        """Load a scaler written by :meth:`save`."""
        params = files.read_json(spark, f"{model_dir}/scaler.json")
        return cls(**{field: tuple(values) for field, values in params.items()})


@dataclass(frozen=True)
class LinearModel:
    """A linear regressor with an intercept and one weight per standardised feature."""

    scaler: Scaler
    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(
        cls, features: Sequence[str], moments: Moments, penalty: float = 0.0
    ) -> LinearModel:
        """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

        If the solution is not unique, the minimum-norm solution is returned.
        """
        scaler = Scaler.fit(features, moments)
        nonconstant_idx = np.flatnonzero(moments.low[:-1] < moments.high[:-1])
        scales = np.array(scaler.scales)[nonconstant_idx]
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.comoment[np.ix_(nonconstant_idx, nonconstant_idx)]
            / np.outer(scales, scales)
        )
        is_nonzero = eigenvalues > _ZERO_TOLERANCE * eigenvalues.max(initial=0.0)
        eigenvalues = eigenvalues[is_nonzero]
        eigenvectors = eigenvectors[:, is_nonzero]

        weights = np.zeros(len(features))
        target_comoments = moments.comoment[nonconstant_idx, -1] / scales
        weights[nonconstant_idx] = eigenvectors @ (
            eigenvectors.T @ target_comoments / (eigenvalues + penalty)
        )
        return cls(scaler, tuple(weights.tolist()), float(moments.mean[-1]))

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature columns."""
        return self.scaler.features

    def terms(self) -> Column:
        """Return an array of per-feature contributions to the prediction, excluding the intercept."""
        return expr(f"array({', '.join(self._terms_sql())})")

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the prediction, computed as a native column expression."""
        prediction = expr(
            _build_balanced_sum_sql([f"{self.intercept!r}D", *self._terms_sql()])
        )
        return df.select(*keep, prediction.alias(PREDICTION_COLUMN))

    def _terms_sql(self) -> list[str]:
        return [
            f"{weight!r}D * {feature_sql}"
            for weight, feature_sql in zip(self.weights, self.scaler.scaled_sql())
        ]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the weights, intercept, scaling parameters and feature list."""
        self.scaler.save(spark, model_dir)
        files.write_json(
            spark,
            f"{model_dir}/weights.json",
            {"weights": self.weights, "intercept": self.intercept},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        params = files.read_json(spark, f"{model_dir}/weights.json")
        return cls(
            Scaler.load(spark, model_dir), tuple(params["weights"]), params["intercept"]
        )


def _build_balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a sum as a balanced expression tree, which Spark analyses much faster than a long chain."""
    mid = len(terms) // 2
    return (
        f"({_build_balanced_sum_sql(terms[:mid])} + {_build_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def fit_least_squares(train_df: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit an ordinary least squares model."""
    return LinearModel.fit(features, compute_training_moments(train_df, features))


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], penalty: float = RIDGE_PENALTY
) -> LinearModel:
    """Fit a ridge regression model. The intercept is not penalised."""
    return LinearModel.fit(
        features, compute_training_moments(train_df, features), penalty
    )
