"""Queries that validate, score and explain scenarios (planned films)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.catalogue import people
from reelcast.features.tables import FEATURES
from reelcast.functions.columns import alias_columns
from reelcast.models.diagnostics import feature_drift
from reelcast.models.linear import fit_ridge
from reelcast.models.split import is_test
from reelcast.models.store import load_model
from reelcast.operators.tasks import run_concurrently
from reelcast.plans import score, train
from reelcast.plans.end_to_end import ForecastRun
from reelcast.queries.features import build_model_table
from reelcast.scenarios import advice, explain, features, forecast, similar, what_if
from reelcast.scenarios.validation import deduplicate_scenarios
from reelcast.sources.tables import load
from reelcast.sources.workspace import materialize, new_folder


def _load_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_scenarios(load(spark, data_dir, "scenarios"))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.build_profiles(load(spark, data_dir, "films"))


def _build_scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all features, materializing the deduplicated scenarios first because they are read three times."""
    scenarios = materialize(_load_scenarios(spark, data_dir), "scenarios")
    return features.with_all_features(scenarios, _load_profiles(spark, data_dir))


def _train_best_model(spark: SparkSession, data_dir: str) -> str:
    model_dir = new_folder(spark, "models")
    train.train(
        materialize(build_model_table(spark, data_dir), "model-table"), model_dir
    )
    return model_dir


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scenario's inputs that fall outside the ranges allowed by the planning form."""
    return score.validate(
        load(spark, data_dir, "scenarios"), new_folder(spark, "validation")
    )


def scenario_talent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity and history features for each scenario's director and actors."""
    features_df = features.with_talent_features(
        _load_scenarios(spark, data_dir), _load_profiles(spark, data_dir)
    )
    return features_df.select("scenario_id", *features.TALENT_FEATURES)


def scenario_plan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget, release date, rating and marketing features for each scenario."""
    features_df = features.with_plan_features(_load_scenarios(spark, data_dir))
    return features_df.select("scenario_id", *features.PLAN_FEATURES)


def scenario_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute genre, theme, studio and title features for each scenario."""
    return _load_scenarios(spark, data_dir).select(
        "scenario_id", *alias_columns(features.content_features())
    )


def scenario_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 103 model features for each scenario."""
    return features.align_features(
        _build_scenario_features(spark, data_dir), FEATURES, keep=["scenario_id"]
    )


def align_scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each scenario's features to the column order of each saved model version."""
    return features.build_vectors_by_version(
        _build_scenario_features(spark, data_dir),
        load(spark, data_dir, "model_columns"),
    )


def scenario_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the model table and the scenarios."""
    return feature_drift(
        build_model_table(spark, data_dir),
        scenario_feature_table(spark, data_dir),
        FEATURES,
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight top-grossing films of similar budget per scenario, filtered by genre if enough match."""
    return similar.look_alikes(
        _load_scenarios(spark, data_dir), load(spark, data_dir, "films")
    )


def scenario_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative factors for each scenario."""
    return advice.factors(
        _load_scenarios(spark, data_dir), _load_profiles(spark, data_dir)
    )


def scenario_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to seven recommendations per scenario for increasing revenue."""
    return advice.recommendations(_load_scenarios(spark, data_dir))


def factor_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean revenue of catalogue films with and without each scenario factor."""
    return advice.evidence(load(spark, data_dir, "films"))


def scenario_budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each scenario's revenue, ROI and catalogue percentile from its budget alone."""
    return forecast.budget_forecasts(
        _load_scenarios(spark, data_dir), load(spark, data_dir, "films")
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each scenario's revenue, ROI and catalogue percentile with the best trained model."""
    scenarios = load(spark, data_dir, "scenarios")
    films = load(spark, data_dir, "films")
    return score.score(
        scenarios,
        films,
        _train_best_model(spark, data_dir),
        new_folder(spark, "scores"),
    )


def scenario_release_month_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each scenario with the ridge model for every month of its planned release year."""
    model = fit_ridge(build_model_table(spark, data_dir).filter(~is_test()), FEATURES)
    return what_if.month_sweep(
        _load_scenarios(spark, data_dir), _load_profiles(spark, data_dir), model
    )


def scenario_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by absolute contribution to each scenario's ridge forecast."""
    model = fit_ridge(build_model_table(spark, data_dir).filter(~is_test()), FEATURES)
    return explain.compute_contributions(
        _load_scenarios(spark, data_dir), _load_profiles(spark, data_dir), model
    )


def scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scenario's revenue prediction interval and loss probability from ridge test residuals."""
    table = materialize(build_model_table(spark, data_dir), "model-table")
    model = fit_ridge(table.filter(~is_test()), FEATURES)
    return explain.estimate_risk(
        _load_scenarios(spark, data_dir),
        _load_profiles(spark, data_dir),
        model,
        table.filter(is_test()),
    )


def recommendation_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scenario's recommendations by the revenue uplift that the best model predicts."""

    def prepare_inputs() -> tuple[DataFrame, DataFrame, what_if.Partners]:
        profiles = materialize(_load_profiles(spark, data_dir), "profiles")
        partners = what_if.Partners.best_of(load(spark, data_dir, "films"), profiles)
        return (
            materialize(_load_scenarios(spark, data_dir), "scenarios"),
            profiles,
            partners,
        )

    model_dir, inputs = run_concurrently(
        spark, [lambda: _train_best_model(spark, data_dir), prepare_inputs]
    )
    scenarios, profiles, partners = inputs
    return what_if.advice_uplift(
        scenarios, profiles, load_model(spark, model_dir).model, partners
    )


def documents_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue from the fetched documents, train a model on it and forecast the scenarios."""
    fetches = load(spark, data_dir, "film_fetches")
    scenarios = load(spark, data_dir, "scenarios")
    return ForecastRun(spark, new_folder(spark, "run"), fetches, scenarios).run()
