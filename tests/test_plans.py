"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from reelcast.queries.index import QUERIES


@pytest.fixture
def plan_of(spark, data_root, capsys, no_automatic_broadcast):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        QUERIES[name](spark, str(data_root / "sf0.01")).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "build_model_table",
        "billed_cast_history",
        "genre_year_performance",
        "similar_films",
        "align_scenario_features",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    operators = " ".join(extract_operators(plan_of(name)))
    assert "Exchange" in operators and not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas", operators
    )


@pytest.mark.parametrize(
    "name", ["genre_flags", "title_features", "release_date_features"]
)
def test_row_level_features_prune_columns_and_avoid_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in extract_operators(plan)
    assert re.search(r"ReadSchema: struct<id:bigint,\w+:string>", plan)


def test_documents_are_parsed_once_and_flattened_before_single_shuffle(plan_of):
    plan = plan_of("extract_crew")
    assert extract_operators(plan).count("Exchange") == 1
    assert plan.count("StructField(credits") == 1 and "StructField(videos" not in plan
    assert re.search(r"PushedFilters: .*EqualTo\(http_status,200\)", plan)
    assert "body" not in re.search(r"\) Exchange\n(.*)", plan)[1]


def test_candidate_query_pushes_down_filters_and_group_limit(plan_of):
    plan = plan_of("candidates_most_voted_per_year")
    assert re.search(
        r"PushedFilters: .*EqualTo\(original_language,en\).*GreaterThanOrEqual\(release_date",
        plan,
    )
    assert extract_operators(plan).index("WindowGroupLimit") < extract_operators(
        plan
    ).index("Exchange")


def test_competition_does_not_shuffle_film_rows(plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\n(.*)", plan_of("release_window_competition")
    )
    assert shuffle_inputs and not any(
        re.search(r"\bid#", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("build_model_table", "films", 2),
        ("similar_films", "films", 1),
        ("scenario_feature_table", "scenarios", 0),
    ],
)
def test_no_redundant_scans_of_wide_or_expensive_inputs(plan_of, name, table, scans):
    assert plan_of(name).count(f"/{table}.parquet") == scans
