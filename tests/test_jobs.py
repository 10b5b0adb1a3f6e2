"""Integration tests for the batch jobs, run through the CLI."""

import math
from dataclasses import replace

import numpy as np
import pytest

from reelcast import cli
from reelcast.plans.end_to_end import STAGES
from reelcast.sources.tables import load, read_table
from tests.comparing import assert_same_rows, index_by_key, run_reference_sql


def run_job(*args: str, **options) -> None:
    cli.main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Run the pipeline from raw table to forecasts with CSV intermediates and return the output directory."""
    output_dir = tmp_path_factory.mktemp("jobs")
    films_path = data_dir / "films.parquet"
    run_job("export-csv", films=films_path, output=output_dir / "csv")
    run_job("engineer", "--also-csv", films=output_dir / "csv", output=output_dir)
    run_job("train", model_table=output_dir / "model_table_csv", models=output_dir)
    run_job(
        "score",
        scenarios=data_dir / "scenarios.parquet",
        films=films_path,
        models=output_dir,
        output=output_dir,
    )
    return output_dir


@pytest.mark.parametrize(
    "table, name",
    [
        ("factors", "scenario_factors"),
        ("recommendations", "scenario_recommendations"),
        ("similar_films",) * 2,
    ],
)
def test_scoring_writes_advice_tables(spark, data_dir, folder, table, name):
    assert_same_rows(
        read_table(spark, f"{folder}/{table}"), run_reference_sql(name, data_dir)
    )


def test_scoring_writes_code_descriptions_and_catalogue_summary(
    spark, data_dir, folder
):
    code_columns = (
        ("factors", "positive"),
        ("factors", "negative"),
        ("recommendations", "recommendations"),
    )
    codes = (
        row[column]
        for table, column in code_columns
        for row in read_table(spark, f"{folder}/{table}").collect()
    )
    assert set().union(*codes) == set(
        index_by_key(read_table(spark, f"{folder}/advice_texts"), "code")
    )
    assert_same_rows(
        read_table(spark, f"{folder}/catalogue"),
        run_reference_sql("dataset_summary", data_dir),
    )


def test_scoring_exits_with_error_when_model_is_missing(spark, data_dir, tmp_path):
    inputs = {
        "scenarios": data_dir / "scenarios.parquet",
        "films": data_dir / "films.parquet",
    }
    with pytest.raises(SystemExit, match="No model is saved"):
        run_job("score", **inputs, models=tmp_path, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_query_command_runs_named_query(spark, data_dir, tmp_path):
    run_job("query", name="roi_distribution", data=data_dir, output=tmp_path)
    assert_same_rows(
        read_table(spark, str(tmp_path)),
        run_reference_sql("roi_distribution", data_dir),
    )
