"""Common interface for revenue models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

PREDICTION_COLUMN = "predicted_log_revenue"
SEED = 42


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""

    def __init__(self) -> None:
        super().__init__(
            "There are no training films; they need a budget, a revenue and a release date."
        )


class Model(Protocol):
    """A fitted regressor of log revenue. It takes raw features and applies any scaling itself."""

    @property
    def features(self) -> tuple[str, ...]:
        """The input feature columns, which must not contain nulls."""

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, which must form a unique key, and ``predicted_log_revenue``."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save everything needed for inference to a new directory."""
