"""Compare linear models and their reports with NumPy solutions fitted on the reference SQL model table."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from reelcast import schemas
from reelcast.features.tables import FEATURES, TARGET
from reelcast.models.base import PREDICTION_COLUMN, EmptyTrainingSetError
from reelcast.models.baseline import BudgetBaseline, evaluate_baseline
from reelcast.models.linear import fit_least_squares, fit_ridge
from reelcast.queries import models, scenarios, streams
from reelcast.sources.tables import create_small_dataframe
from tests.builders import make_film, make_dataframe, write_parquet
from tests.comparing import index_by_key, run_sql, run_reference_sql

COLUMNS = list(FEATURES)


class ReferenceRidge:
    """Closed-form ridge regression on standardized features with an L2 penalty of 1."""

    def __init__(self, train: pd.DataFrame) -> None:
        self.mean = train[COLUMNS].mean()
        self.scale = train[COLUMNS].std(ddof=0).replace(0, 1)
        scaled = ((train[COLUMNS] - self.mean) / self.scale).to_numpy()
        self.intercept = train[TARGET].mean()
        centred = train[TARGET].to_numpy() - self.intercept
        self.weights = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(COLUMNS)), scaled.T @ centred
        )

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return (
            features[COLUMNS] - self.mean
        ) / self.scale @ self.weights + self.intercept


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def table(data_dir):
    features, splits = (
        run_reference_sql(name, data_dir).to_pandas()
        for name in ("build_model_table", "split_train_test")
    )
    return features.merge(splits).set_index("id")


@pytest.fixture(scope="module")
def ridge(table):
    return ReferenceRidge(table[table.split == "train"])


@pytest.fixture(scope="module")
def plans(data_dir):
    return (
        run_reference_sql("scenario_feature_table", data_dir)
        .to_pandas()
        .set_index("scenario_id")
        .query("budget > 0")
    )


def test_ridge_predictions(spark, data_dir, table, ridge):
    actual_df = models.ridge_predictions(spark, str(data_dir))
    assert dict(actual_df.select("id", PREDICTION_COLUMN).collect()) == pytest.approx(
        dict(ridge.predict(table)), abs=1e-9
    )


def test_ridge_weights(spark, data_dir, ridge):
    rows = (
        models.ridge_feature_importance(spark, str(data_dir)).orderBy("rank").collect()
    )
    assert {row.feature: row.weight for row in rows} == pytest.approx(
        dict(zip(FEATURES, ridge.weights)), abs=1e-9
    )
    assert [row.importance for row in rows] == pytest.approx(
        sorted(np.abs(ridge.weights), reverse=True), abs=1e-9
    )


def test_least_squares_handles_collinear_features(spark, data_dir, table, ridge):
    train = table[table.split == "train"]
    design_matrix = np.column_stack(
        [np.ones(len(train)), (train[COLUMNS] - ridge.mean) / ridge.scale]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, train[TARGET])
    assert rank < design_matrix.shape[1]
    actual_df = (
        models.linear_predictions(spark, str(data_dir))
        .where("split = 'train'")
        .select("id", PREDICTION_COLUMN)
    )
    assert dict(actual_df.collect()) == pytest.approx(
        dict(zip(train.index, design_matrix @ coefficients)), abs=1e-8
    )


def test_yearly_backtest_metrics(spark, data_dir, table):
    actual = index_by_key(models.yearly_backtest(spark, str(data_dir)), "release_year")
    assert sorted(actual) == list(range(2010, 2025))
    for year, row in actual.items():
        train = table[table.release_year < year]
        test = table[table.release_year == year]
        error = ReferenceRidge(train).predict(test) - test[TARGET]
        mse = (error**2).mean()
        expected = (
            year,
            len(train),
            len(test),
            mse**0.5,
            error.abs().mean(),
            1 - mse / test[TARGET].var(ddof=0),
        )
        assert tuple(row) == pytest.approx(expected, abs=1e-9)


def test_month_sweep_matches_scoring_rescheduled_scenarios(
    spark, data_dir, ridge, tmp_path
):
    rows = run_sql(
        "SELECT *, year(release_date) AS year FROM scenarios WHERE budget > 0", data_dir
    ).to_pylist()
    rescheduled = [
        row
        | {
            "scenario_id": 100 * row["scenario_id"] + month,
            "release_date": date(row["year"], month, 15),
        }
        for row in rows
        for month in range(1, 13)
    ]
    write_parquet(rescheduled, schemas.SCENARIO, tmp_path / "scenarios.parquet")
    (tmp_path / "films.parquet").symlink_to(data_dir / "films.parquet")
    expected = ridge.predict(
        run_reference_sql("scenario_feature_table", tmp_path)
        .to_pandas()
        .set_index("scenario_id")
    )

    actual = scenarios.scenario_release_month_sweep(spark, str(data_dir)).toPandas()
    keys = 100 * actual.scenario_id + actual.release_month
    assert dict(zip(keys, actual[PREDICTION_COLUMN])) == pytest.approx(
        dict(expected), abs=1e-8
    )
    assert (
        actual["rank"]
        == actual.groupby("scenario_id")[PREDICTION_COLUMN].rank(ascending=False)
    ).all()


def test_prediction_calibration(spark, data_dir, table, ridge):
    test = table[table.split == "test"]
    predicted = ridge.predict(test)
    rows = models.prediction_calibration(spark, str(data_dir)).collect()
    assert sum(row.film_count for row in rows) == len(test)
    bin_edges = np.linspace(
        min(*predicted, *test[TARGET]), max(*predicted, *test[TARGET]), 21
    )
    for row in rows:
        in_bin = predicted.between(bin_edges[row.band - 1], bin_edges[row.band])
        expected = (
            bin_edges[row.band - 1],
            in_bin.sum(),
            predicted[in_bin].mean(),
            test[TARGET][in_bin].mean(),
        )
        assert (
            row.band_low,
            row.film_count,
            row.mean_predicted,
            row.mean_actual,
        ) == pytest.approx(expected)


def test_scenario_feature_contributions(spark, data_dir, ridge, plans):
    expected = (plans[COLUMNS] - ridge.mean) / ridge.scale * ridge.weights
    rows = scenarios.scenario_contributions(spark, str(data_dir)).collect()
    assert len(rows) == 10 * len(plans)
    for scenario_id, rank, feature, contribution in rows:
        assert contribution == pytest.approx(expected.at[scenario_id, feature])
        assert abs(contribution) == pytest.approx(
            sorted(expected.loc[scenario_id].abs())[-rank]
        )


def test_scenario_risk_matches_residual_distribution(
    spark, data_dir, table, ridge, plans
):
    test = table[table.split == "test"]
    residuals = test[TARGET] - ridge.predict(test)
    actual = scenarios.scenario_risk(spark, str(data_dir)).collect()
    predicted = ridge.predict(plans)
    assert len(actual) == len(plans)
    for row in actual:
        outcomes = np.expm1(predicted[row.scenario_id] + residuals)
        assert row.loss_probability == pytest.approx(np.mean(outcomes < row.budget))
        cdf_values = [
            np.mean(outcomes < amount)
            for amount in (row.low_revenue, row.median_revenue, row.high_revenue)
        ]
        assert cdf_values == pytest.approx([0.1, 0.5, 0.9], abs=2 / len(test))


def test_streaming_forecasts(spark, data_dir, ridge, plans):
    actual = index_by_key(
        streams.stream_scenario_forecasts(spark, str(data_dir)), "scenario_id"
    )
    assert {
        key: row[PREDICTION_COLUMN] for key, row in actual.items()
    } == pytest.approx(dict(ridge.predict(plans)), abs=1e-8)


def test_constant_feature_has_unit_scale_and_zero_weight(spark):
    df = create_small_dataframe(
        spark,
        [(0.1, x, 2.0 * x + 1) for x in range(7)],
        f"fixed double, x long, {TARGET} double",
    )
    model = fit_least_squares(df, ["fixed", "x"])
    assert (model.scaler.scales[0], model.weights[0]) == (1.0, 0.0)
    assert dict(model.predict(df, ["x"]).collect()) == pytest.approx(
        {x: 2.0 * x + 1 for x in range(7)}
    )
    assert fit_ridge(df.where("x = 3"), ["fixed", "x"]).intercept == 7.0
    with pytest.raises(EmptyTrainingSetError):
        fit_ridge(df.where("x < 0"), ["x"])


def test_budget_baseline_handles_zero_variance_and_empty_input(spark):
    films_df = make_dataframe(
        spark, [make_film(1, revenue=9), make_film(2, revenue=99)], schemas.FILM
    )
    assert BudgetBaseline.fit(films_df) == BudgetBaseline(
        2, 0.0, pytest.approx(np.log(1000) / 2)
    )
    assert evaluate_baseline(films_df.where("id < 0")).collect() == [
        (0, 0, *[None] * 9)
    ]
