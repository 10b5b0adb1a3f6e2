"""Tests for scenario features, recommendations and forecasts using hand-written edge cases."""

import math
import sys

import pytest

from reelcast import schemas
from reelcast.catalogue.people import build_profiles
from reelcast.queries import scenarios as queries
from reelcast.queries.index import QUERIES
from tests.builders import make_film, make_scenario, write_parquet
from tests.comparing import assert_same_rows, index_by_key, run_reference_sql

FILMS = [
    *(
        make_film(
            film_id, budget=100, revenue=film_id, genres="War", director_name="Ada"
        )
        for film_id in range(1, 5)
    ),
    *(
        make_film(film_id, budget=100, revenue=film_id, genres="Music", release_date="")
        for film_id in range(5, 8)
    ),
    make_film(
        8,
        budget=50,
        revenue=50,
        actor_1_name="Bo",
        actor_1_popularity=30,
        actor_2_name="Bo",
        actor_2_popularity=20,
    ),
    make_film(
        9,
        budget=150,
        revenue=50,
        actor_3_name="Cy",
        actor_3_popularity=None,
        production_companies="Big Disney,Tiny",
    ),
    make_film(10, budget=49, revenue=999, director_name="(Select)"),
    make_film(11, budget=151, revenue=0, director_name="(Unknown Director)"),
]
SCENARIOS = [
    make_scenario(1, budget=100, genres=["War", "War", None]),
    make_scenario(
        2,
        budget=100,
        genres=["Music"],
        title="2012",
        studios=[None],
        director="(Select)",
    ),
    make_scenario(
        3,
        budget=100,
        genres=[""],
        actors=["(Unknown)", None, "", "Bo", "Cy", "New", "Ignored"],
    ),
    make_scenario(
        4,
        budget=101,
        genres=["usi", "a"],
        actors=[],
        director="(Unknown Director)",
        certification=None,
    ),
    make_scenario(
        5,
        budget=-5,
        international_reach=-3,
        num_trailers=0,
        is_franchise=2,
        director="Ada",
        title="",
    ),
    make_scenario(
        5,
        budget=-5,
        international_reach=-3,
        num_trailers=0,
        is_franchise=2,
        director="Ada",
        title="",
    ),
]
MODEL_COLUMNS = [
    {
        "column_id": column_id,
        "model_version": "it's",
        "ordinal": ordinal,
        "feature": feature,
    }
    for column_id, (ordinal, feature) in enumerate(
        [
            (3, "budget"),
            (1, "Budget"),
            (1, "num_videos"),
            (2, "scenario_id"),
            (9, "budget"),
            (10, "a`b)"),
        ]
    )
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("scenarios")
    write_parquet(FILMS, schemas.FILM, tmp_dir / "films.parquet")
    write_parquet(SCENARIOS, schemas.SCENARIO, tmp_dir / "scenarios.parquet")
    write_parquet(
        MODEL_COLUMNS, schemas.MODEL_COLUMN, tmp_dir / "model_columns.parquet"
    )
    return tmp_dir


@pytest.mark.parametrize(
    "name",
    [
        "validate_scenarios",
        "scenario_plan_features",
        "scenario_feature_table",
        "align_scenario_features",
        "similar_films",
        "scenario_factors",
        "scenario_recommendations",
        "scenario_budget_forecast",
    ],
)
def test_edge_case_scenarios_match_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, str(data_dir)), run_reference_sql(name, data_dir)
    )


def test_talent_features_skip_placeholder_actors_and_use_defaults_for_unmatched_names(
    spark, data_dir
):
    rows = index_by_key(
        queries.scenario_talent_features(spark, str(data_dir)), "scenario_id"
    )
    assert [rows[3][f"actor_{slot}_popularity"] for slot in (1, 2, 3)] == [25, 2, 2]
    assert (rows[3].lead_actor_prior_films, rows[3].num_cast, rows[4].num_cast) == (
        1,
        5,
        0,
    )
    assert [
        (rows[key].director_popularity, rows[key].director_prior_films)
        for key in (2, 5)
    ] == [(1, 0), (0, 4)]


def test_alignment_fills_unknown_features_with_zero(spark, data_dir):
    rows = index_by_key(
        queries.align_scenario_features(spark, str(data_dir)), "scenario_id"
    )
    assert rows[1].features == [0, 3, 0, 100, 100, 0]
