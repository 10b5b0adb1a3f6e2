"""Edge case tests for film feature engineering."""

import pytest

from reelcast import schemas
from reelcast.features import competition, history
from reelcast.features.tables import (
    AFTER_RELEASE_COLUMNS,
    FEATURES,
    build_feature_table,
    get_feature_columns,
    model_table,
)
from reelcast.films import filter_usable_films
from tests.builders import MILLION, make_film, make_dataframe
from tests.comparing import index_by_key

CASES = [
    ({"release_date": "2024-01-01"}, {"release_dayofweek": 0, "is_weekend_release": 0}),
    (
        {"release_date": "1999-12-31"},
        {"days_since_2000": -1, "is_weekend_release": 1, "is_holiday_release": 1},
    ),
    ({"budget": 15 * MILLION - 1}, {"is_low_budget": 1, "is_mid_budget": 0}),
    ({"budget": 15 * MILLION}, {"is_low_budget": 0, "is_mid_budget": 1}),
    (
        {"budget": 100 * MILLION},
        {"is_mid_budget": 0, "is_blockbuster_budget": 1, "roi": -0.99},
    ),
    *(
        ({"title": title}, {"title_suggests_sequel": 1})
        for title in ("Ash 3.14", "Ash v Orlo", "🎬iv", "PART\n")
    ),
    *(
        ({"title": title}, {"title_suggests_sequel": 0})
        for title in ("2041", "Party", "é2", "2_", "𝐀2", None)
    ),
    ({"title": ""}, {"title_length": 0, "title_word_count": 0}),
    ({"title": None}, {"title_length": None, "title_word_count": None}),
    ({"title": " a b　🎬\t"}, {"title_length": 7, "title_word_count": 3}),
    (
        {"genres": "Docudrama,AWARD Show"},
        {"genre_drama": 1, "genre_war": 1, "genre_documentary": 0},
    ),
    (
        {"keywords": "glove,car  chase"},
        {"keyword_romance": 1, "keyword_action_heavy": 0},
    ),
    (
        {"production_companies": "Vennick Broadcasting"},
        {"is_warner": 1, "has_major_studio": 0},
    ),
    (
        {"certification": " R\n"},
        {"certification": "R", "certification_clean": "R", "cert_r": 1},
    ),
    ({"certification": "pg-13"}, {"certification_clean": "Other", "cert_pg13": 0}),
    ({"certification": None}, {"certification": "", "certification_clean": "Unknown"}),
    (
        {"days_trailer_before_release": None},
        {"late_marketing": 0, "early_marketing": 0},
    ),
    ({"days_trailer_before_release": -5}, {"late_marketing": 1}),
    ({"days_trailer_before_release": 180}, {"early_marketing": 0}),
    ({"num_translations": -1}, {"log_translations": None}),
    (
        {"actor_1_popularity": 1, "actor_2_popularity": None, "actor_3_popularity": 3},
        {
            "avg_actor_popularity": 2,
            "max_actor_popularity": 3,
            "total_star_power": None,
        },
    ),
    (
        {f"actor_{slot}_popularity": None for slot in (1, 2, 3)},
        {"avg_actor_popularity": None, "has_popular_lead": 0},
    ),
    (
        {"writer_popularity": None, "composer_popularity": 10},
        {"total_crew_popularity": 10, "has_popular_composer": 0},
    ),
]


@pytest.fixture(scope="module")
def engineered(spark):
    films = [
        make_film(film_id, **overrides) for film_id, (overrides, _) in enumerate(CASES)
    ]
    return build_feature_table(make_dataframe(spark, films, schemas.FILM))


@pytest.fixture(scope="module")
def engineered_rows(engineered):
    return index_by_key(engineered)


@pytest.mark.parametrize("number", range(len(CASES)))
def test_feature_edge_cases(engineered_rows, number):
    expected = CASES[number][1]
    assert {name: engineered_rows[number][name] for name in expected} == expected


def test_model_table_has_all_features_and_no_nulls_or_target_leakage(engineered):
    model_df = model_table(engineered)
    assert (len(engineered.columns), len(set(FEATURES))) == (137, 103)
    assert get_feature_columns(model_df) == FEATURES
    assert not {"revenue", *AFTER_RELEASE_COLUMNS} & set(model_df.columns)
    assert all(None not in row for row in model_df.collect())


def test_skips_features_for_missing_optional_columns(spark):
    films_df = make_dataframe(spark, [make_film(1)], schemas.FILM).drop(
        "num_teasers", "composer_popularity"
    )
    missing = set(FEATURES) - set(
        get_feature_columns(model_table(build_feature_table(films_df)))
    )
    assert missing == {
        "num_teasers",
        "has_teaser",
        "composer_popularity",
        "has_popular_composer",
    }


def test_filters_out_invalid_or_malformed_release_dates(spark):
    dates = [
        "2020-02-29",
        None,
        "",
        "2018",
        "2019-02-30",
        "2019-2-3",
        " 2020-01-01",
        "2020-01-01\n",
        "0000-01-01",
    ]
    films_df = make_dataframe(
        spark,
        [make_film(i, release_date=date_str) for i, date_str in enumerate(dates)],
        schemas.FILM,
    )
    assert list(index_by_key(filter_usable_films(films_df))) == [0]


@pytest.fixture(scope="module")
def careers(spark):
    films = [
        make_film(
            1, director_name="Ada", actor_1_name="Bo", actor_2_name="Bo", revenue=10
        ),
        make_film(2, director_name="Ada", actor_3_name="Bo", revenue=20),
        make_film(
            3,
            director_name="Ada",
            actor_1_name="Bo",
            revenue=60,
            release_date="2020-01-15",
        ),
        make_film(4, director_name="Ada ", release_date="2020-01-16"),
        make_film(5, director_name="", release_date="2019-12-18", budget=100 * MILLION),
        make_film(6, director_name="", release_date="2021-01-01"),
        make_film(7, director_name="Ada", revenue=0, release_date="2019-01-01"),
    ]
    return filter_usable_films(make_dataframe(spark, films, schemas.FILM))


def test_same_day_films_are_ordered_by_id_in_history_and_excluded_from_point_in_time_features(
    careers,
):
    track_record = index_by_key(
        history.track_record(careers, "director").withColumns(
            history.director_features()
        )
    )
    point_in_time = index_by_key(history.build_point_in_time_features(careers))
    assert [
        track_record[film_id].director_historical_avg_revenue for film_id in range(1, 7)
    ] == [0, 10, 15, 0, 0, 0]
    assert [
        point_in_time[film_id].director_prior_avg_revenue for film_id in range(1, 7)
    ] == [0, 0, 15, 0, 0, 0]
    assert (
        point_in_time[3].lead_prior_films,
        point_in_time[3].lead_prior_avg_revenue,
    ) == (1, 10)


def test_duplicate_cast_credits_count_as_one_prior_film(careers):
    rows = sorted(history.build_billed_cast_features(careers).drop("name").collect())
    assert rows == [(1, 1, 0, 0), (1, 2, 0, 0), (2, 3, 0, 0), (3, 1, 2, 15)]


def test_14_day_competition_window_crosses_year_boundary(careers):
    actual = index_by_key(competition.aggregate_competing_releases(careers))
    assert [actual[film_id].rivals for film_id in range(1, 7)] == [3, 3, 3, 1, 2, 0]
    assert (
        actual[1].blockbuster_rivals,
        actual[1].rival_budget,
        actual[5].blockbuster_rivals,
    ) == (1, 102 * MILLION, 0)
