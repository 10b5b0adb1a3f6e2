"""Queries that train and evaluate revenue models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from reelcast.features.tables import (
    AFTER_RELEASE_COLUMNS,
    FEATURES,
    TARGET,
    model_table,
)
from reelcast.films import filter_usable_films
from reelcast.models import diagnostics, selection
from reelcast.models.base import Model
from reelcast.models.baseline import evaluate_baseline
from reelcast.models.linear import fit_least_squares, fit_ridge
from reelcast.models.split import is_test, get_split_sizes, with_split
from reelcast.models.store import save_model
from reelcast.models.trees.boosting import fit_boosted_trees
from reelcast.models.trees.forest import fit_forest
from reelcast.models.trees.training_set import training_set
from reelcast.plans import prepare, train
from reelcast.queries.features import build_model_table, engineer_features
from reelcast.sources.tables import load
from reelcast.sources.workspace import materialize, new_folder

log = logging.getLogger(__name__)


def _materialise_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the model table to avoid recomputing it on each training pass."""
    return materialize(build_model_table(spark, data_dir), "model-table")


def _predict_all(model: Model, table: DataFrame) -> DataFrame:
    return model.predict(with_split(table), ["id", "split", TARGET])


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable film to the training or test set using a deterministic 80/20 split."""
    films = filter_usable_films(load(spark, data_dir, "films")).select("id")
    log.info("The split has %d training and %d test films.", *get_split_sizes(films))
    return with_split(films)


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the training set and return each feature's parameters and scaled test range."""
    return prepare.scale(
        _materialise_model_table(spark, data_dir), new_folder(spark, "scaling")
    )


def budget_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the budget-only baseline regression."""
    return evaluate_baseline(load(spark, data_dir, "films"))


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted log revenue per film, using least squares regression."""
    table = _materialise_model_table(spark, data_dir)
    return _predict_all(fit_least_squares(table.filter(~is_test()), FEATURES), table)


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted log revenue per film, using a saved and reloaded ridge model."""
    table = _materialise_model_table(spark, data_dir)
    model = fit_ridge(table.filter(~is_test()), FEATURES)
    return _predict_all(
        save_model(spark, selection.RIDGE, model, new_folder(spark, "ridge")).model,
        table,
    )


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted log revenue per film, using a random forest."""
    table = _materialise_model_table(spark, data_dir)
    with training_set(table.filter(~is_test()), FEATURES) as train_data:
        model = fit_forest(train_data)
    return _predict_all(model, table)


def boosted_trees_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted log revenue per film, using a saved and reloaded boosted tree model."""
    table = _materialise_model_table(spark, data_dir)
    with training_set(table.filter(~is_test()), FEATURES) as train_data:
        model = fit_boosted_trees(train_data)
    return _predict_all(
        save_model(
            spark, selection.BOOSTING, model, new_folder(spark, "boosting")
        ).model,
        table,
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four regressors, save the best and return the test metrics of each."""
    return train.train(
        _materialise_model_table(spark, data_dir), new_folder(spark, "models")
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated R2 for 36 boosting hyperparameter combinations, refitting and saving the best."""
    return train.tune(
        _materialise_model_table(spark, data_dir), new_folder(spark, "tuning")
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by importance for the random forest and for the boosted trees."""
    train_df = _materialise_model_table(spark, data_dir).filter(~is_test())
    return diagnostics.tree_importance(
        spark, selection.fit_tree_models(train_df, FEATURES)
    )


def ridge_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's coefficients, ranked by absolute value."""
    train_df = build_model_table(spark, data_dir).filter(~is_test())
    return diagnostics.weight_importance(spark, fit_ridge(train_df, FEATURES))


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test error after each of the 500 boosting rounds."""
    table = _materialise_model_table(spark, data_dir)
    with training_set(table.filter(~is_test()), FEATURES) as train_data:
        model = fit_boosted_trees(train_data)
    return diagnostics.learning_curve(model, table)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a ridge model on each year from 2010 to 2024, training only on earlier films."""
    return diagnostics.backtest(_materialise_model_table(spark, data_dir), FEATURES)


def prediction_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's test errors by budget tier, franchise and genre."""
    table = _materialise_model_table(spark, data_dir)
    return diagnostics.errors_by_segment(
        fit_ridge(table.filter(~is_test()), FEATURES), table.filter(is_test())
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean actual and predicted log revenue on the test set, binned by ridge prediction."""
    table = _materialise_model_table(spark, data_dir)
    model = fit_ridge(table.filter(~is_test()), FEATURES)
    return diagnostics.calibration(
        model.predict(table.filter(is_test()), ["id", TARGET])
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate log revenue with each feature and with the columns excluded to prevent target leakage."""
    table = model_table(engineer_features(spark, data_dir), keep=AFTER_RELEASE_COLUMNS)
    return diagnostics.target_correlations(table, FEATURES, AFTER_RELEASE_COLUMNS)
