"""Budget-only regression baseline that every full model must outperform."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, log1p, regr_slope, when

from reelcast.features.tables import TARGET
from reelcast.films import has_financials, filter_usable_films
from reelcast.functions.columns import alias_columns
from reelcast.models import metrics
from reelcast.models.base import PREDICTION_COLUMN
from reelcast.models.split import is_test


@dataclass(frozen=True)
class BudgetBaseline:
    """Least-squares regression of log revenue on log budget. Slope and intercept are None without training data."""

    films: int
    slope: float | None
    intercept: float | None

    @classmethod
    def fit(cls, films_df: DataFrame) -> BudgetBaseline:
        """Fit on films with known budget and revenue. The slope is zero if all budgets are equal."""
        x, y = log1p("budget"), log1p("revenue")
        slope = when(F.min(x) == F.max(x), 0.0).otherwise(regr_slope(y, x))
        return cls(
            *films_df.filter(has_financials())
            .agg(count("*"), slope, avg(y) - slope * avg(x))
            .first()
        )

    def log_revenue(self) -> Column:
        """Return the log revenue predicted from the ``budget`` column."""
        return log1p("budget") * lit(self.slope) + lit(self.intercept)


def evaluate_baseline(films_df: DataFrame) -> DataFrame:
    """Fit the baseline on the training set and return one row with its coefficients and test metrics."""
    films_df = filter_usable_films(films_df)
    baseline = BudgetBaseline.fit(films_df.filter(~is_test()))
    test_df = films_df.filter(is_test()).select(
        log1p("revenue").alias(TARGET), baseline.log_revenue().alias(PREDICTION_COLUMN)
    )
    return test_df.agg(
        lit(baseline.films).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        lit(baseline.slope).cast("double").alias("slope"),
        lit(baseline.intercept).cast("double").alias("intercept"),
        *alias_columns(
            metrics.log_errors() | metrics.dollar_errors() | metrics.common_range()
        ),
    )
