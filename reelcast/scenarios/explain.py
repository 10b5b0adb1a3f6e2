"""Feature attribution and uncertainty estimates for forecasts. All functions expect one row per scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log1p,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from reelcast.features.tables import TARGET
from reelcast.functions.text import string_array
from reelcast.models.base import PREDICTION_COLUMN, Model
from reelcast.models.linear import LinearModel
from reelcast.operators.count_below import with_count_below
from reelcast.scenarios.features import align_features, with_all_features
from reelcast.scenarios.forecast import in_dollars, predict
from reelcast.scenarios.validation import is_scorable
from reelcast.sources.workspace import materialize


def compute_contributions(
    scenarios: DataFrame, profiles: DataFrame, model: LinearModel, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` features by absolute contribution for each scorable scenario.

    Each ``contribution`` is in log dollars, relative to the average film. The contributions of all
    features plus the intercept sum to the prediction.
    """
    features_df = align_features(
        with_all_features(scenarios.filter(is_scorable()), profiles),
        model.features,
        ["scenario_id"],
    )
    sorted_contributions = sort_array(
        zip_with(
            "terms",
            string_array(model.features),
            lambda term, name: struct(
                (-F.abs(term)).alias("size"), name.alias("feature"), term.alias("term")
            ),
        )
    )
    return (
        features_df.select("scenario_id", model.terms().alias("terms"))
        .select(
            "scenario_id",
            posexplode(F.slice(sorted_contributions, 1, top_n)).alias("place", "one"),
        )
        .select(
            "scenario_id",
            (col("place") + 1).alias("rank"),
            "one.feature",
            col("one.term").alias("contribution"),
        )
    )


def estimate_risk(
    scenarios: DataFrame,
    profiles: DataFrame,
    model: Model,
    holdout_df: DataFrame,
    coverage: float = 0.8,
) -> DataFrame:
    """Estimate a revenue prediction interval and the probability of a loss for each scorable scenario.

    The interval has the given ``coverage``, and a loss means revenue below the budget. Both estimates
    assume that forecast errors follow the distribution of the model's residuals on ``holdout_df``.
    """
    residuals = model.predict(holdout_df, ["id", TARGET]).select(
        (col(TARGET) - col(PREDICTION_COLUMN)).alias("miss")
    )
    residuals = materialize(residuals, "misses")
    quantiles = {
        "low_revenue": (1 - coverage) / 2,
        "median_revenue": 0.5,
        "high_revenue": (1 + coverage) / 2,
    }
    num_residuals, *offsets = residuals.agg(
        count("*"), *(percentile_approx("miss", q) for q in quantiles.values())
    ).first()

    break_even = log1p("budget") - col(PREDICTION_COLUMN)
    return with_count_below(
        predict(scenarios, profiles, model),
        "worse",
        break_even,
        residuals,
        key="scenario_id",
    ).select(
        "scenario_id",
        "budget",
        *(
            in_dollars(col(PREDICTION_COLUMN) + lit(offset)).alias(name)
            for name, offset in zip(quantiles, offsets)
        ),
        try_divide("worse", lit(num_residuals)).alias("loss_probability"),
    )
