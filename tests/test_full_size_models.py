"""Tests for queries that train full-size tree models. Queries on the same films share one boosted model."""

from functools import cache, partial

import numpy as np
import pytest

from reelcast.features.tables import FEATURES
from reelcast.operators.tasks import run_concurrently
from reelcast.queries import models, scenarios
from tests.comparing import run_sql, run_reference_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def baseline(data_dir):
    return run_reference_sql("budget_baseline_metrics", data_dir).to_pandas().iloc[0]


@pytest.fixture(scope="module")
def scorable(data_dir):
    return set(
        run_sql("SELECT scenario_id FROM scenarios WHERE budget > 0", data_dir)[
            "scenario_id"
        ].to_pylist()
    )


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    """Return a cached query runner. Train both boosted models concurrently, since each alone leaves cores idle."""
    run_query = cache(lambda query: query(spark, str(data_dir)).toPandas())
    training_queries = (
        models.boosted_trees_predictions,
        scenarios.documents_to_forecasts,
    )
    run_concurrently(spark, [partial(run_query, query) for query in training_queries])
    return run_query


@pytest.mark.parametrize(
    "query", [models.random_forest_predictions, models.boosted_trees_predictions]
)
def test_tree_models_outperform_budget_baseline(result_of, baseline, query):
    films = result_of(query)
    test = films[films.split == "test"]
    assert films.id.is_unique and (len(films) - len(test), len(test)) == (
        baseline.n_train,
        baseline.n_test,
    )
    assert (
        np.sqrt(np.mean((test.predicted_log_revenue - test.log_revenue) ** 2))
        < baseline.rmse
    )


def test_model_comparison_selects_highest_r2(result_of, baseline):
    metrics = result_of(models.train_and_compare_models)
    assert len(metrics) == 4 and (metrics.r2 > baseline.r2).all()
    assert list(metrics.index[metrics.is_best]) == [metrics.r2.idxmax()]


def test_tree_feature_importance(result_of):
    importances = result_of(models.tree_feature_importance)
    assert len(importances.drop_duplicates(["model", "feature"])) == 40 and set(
        importances.feature
    ) <= set(FEATURES)
    assert (
        importances.groupby("model")
        .importance.sum()
        .between(20 / len(FEATURES), 1)
        .all()
    )


def test_training_rmse_decreases_over_boosting_rounds(result_of):
    curve = result_of(models.boosting_round_curve).set_index("boost_round")
    assert (
        len(curve) == 500
        and curve.train_rmse[1] > curve.train_rmse[100] > curve.train_rmse[500]
    )


@pytest.mark.parametrize(
    "query", [scenarios.score_scenarios, scenarios.documents_to_forecasts]
)
def test_every_scorable_scenario_gets_one_forecast(result_of, scorable, query):
    forecasts = result_of(query).sort_values("predicted_revenue")
    assert (
        sorted(forecasts.scenario_id) == sorted(scorable)
        and forecasts.model.nunique() == 1
    )
    assert forecasts.predicted_revenue.between(1e6, np.inf, inclusive="left").all()
    assert forecasts.percentile.is_monotonic_increasing


def test_every_recommendation_gets_an_uplift_estimate(result_of, data_dir, scorable):
    recommendations = run_reference_sql(
        "scenario_recommendations", data_dir
    ).to_pylist()
    expected = [
        (row["scenario_id"], code)
        for row in recommendations
        for code in row["recommendations"]
    ]
    uplift = result_of(scenarios.recommendation_uplift)
    actual = sorted(zip(uplift.scenario_id, uplift.recommendation))
    assert actual == sorted(pair for pair in expected if pair[0] in scorable)
    assert uplift[uplift.recommendation == "increase_budget"].revenue_gain.median() > 0
