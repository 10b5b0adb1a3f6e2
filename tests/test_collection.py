"""Test candidate selection, document extraction and revision tracking on handwritten rows."""

import json
import logging
from datetime import date

import pytest

from reelcast import schemas
from reelcast.collection import candidates, progress, revisions
from reelcast.collection.extraction import flatten_documents
from reelcast.plans import collect
from reelcast.sources.documents import read_document_files
from reelcast.sources.outputs import read_films
from reelcast.sources.tables import read_table
from tests.builders import make_fetch, make_film, make_dataframe, make_listing
from tests.comparing import index_by_key

# Synthetic response bodies, deliberately malformed for testing.
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "{}",
    '{"id": null, "title": "Wrong"}',
    "<html>busy</html>",
    '{"id": 1, "title": "Wrong"',
    '{"id": 1, "title": "Wrong", "genres": [{"name": "War"}',
    '{"id": 1, "title": "Wrong", "genres": [{"name": "War"}]',
    '{"id": 1, "title": "Wrong", "genres": [1 x]}',
    '{"id": 1, "title": "Wrong"} trailing',
    '{"id": 1, "title": "Wrong"}}',
    '{"id": 1, "title": "Wrong"}, {"id": 1}',
    '[{"id": 1, "title": "Wrong"}]',
    '{"id": 1, "title": "Wrong"}],"x":[1',
    '{"id": 1, "title": "Wrong"}, {}],"x":[1',
    '{"id": 1, "title": "Wrong"}]}',
    "{'id': 1, 'title': 'Wrong'}",
    '{"id": 1, "title": "Wrong", "popularity": NaN}',
]


def make_releases(*countries):
    entries = [
        {
            "iso_3166_1": country,
            "release_dates": [
                {"type": release_type, "certification": rating}
                for release_type, rating in releases
            ],
        }
        for country, releases in countries
    ]
    return {"release_dates": {"results": entries}}


def make_videos(release_date, *videos):
    results = [
        {"type": video_type, "published_at": published_at}
        for video_type, published_at in videos
    ]
    return {"release_date": release_date, "videos": {"results": results}}


def names(*values):
    return [{"name": value} for value in values]


DOCUMENTS = [
    (
        {},
        {
            "title": None,
            "budget": 0,
            "genres": "",
            "num_cast": 0,
            "director_popularity": 0,
            "certification": "",
        },
    ),
    (
        {"title": "", "tagline": " ", "overview": "a🎬"},
        {"title": "", "has_tagline": 1, "overview_length": 2},
    ),
    ({"runtime": "long", "budget": 7}, {"runtime": None, "budget": 7}),
    ({"belongs_to_collection": {}}, {"is_franchise": 0}),
    ({"belongs_to_collection": {"poster": None}}, {"is_franchise": 1}),
    (
        {"production_companies": names("A, Inc.", None, "C", "D"), "genres": [None]},
        {
            "production_companies": "A, Inc.,C",
            "num_production_companies": 4,
            "genres": "",
            "num_genres": 1,
        },
    ),
    (
        {"keywords": {"keywords": names(*"abcdefghijkl")}},
        {"keywords": "a,b,c,d,e,f,g,h,i,j", "num_keywords": 12},
    ),
    (
        {
            "credits": {
                "crew": [
                    {"job": "Director", "popularity": 3},
                    {"job": "Director", "name": "Second"},
                ]
            }
        },
        {"director_name": None, "director_popularity": 3},
    ),
    (
        {
            "credits": {
                "crew": [
                    {"job": "Producer", "popularity": -2},
                    {"job": "Producer"},
                    {"job": "producer"},
                ]
            }
        },
        {"num_producers": 2, "producer_popularity": 0},
    ),
    (make_releases(("US", [(1, "R"), (3, "")])), {"certification": ""}),
    (make_releases(("US", [(1, "R"), (2, None), (3, "G")])), {"certification": ""}),
    (make_releases(("US", [(1, ""), (4, " PG")])), {"certification": " PG"}),
    (
        make_releases(("GB", [(3, "15")]), ("US", []), ("US", [(3, "R")])),
        {"certification": "", "num_release_countries": 3},
    ),
    (
        make_videos("2019-01-11", ("Trailer", "2019-01-01T23:30:00Z")),
        {"days_trailer_before_release": 10},
    ),
    (
        make_videos("2019-01-11", ("Teaser", "2019-01-12T23:30:00.5-02:00")),
        {"days_trailer_before_release": -2},
    ),
    *(
        (
            make_videos("2019-01-11", ("Trailer", published_at)),
            {"days_trailer_before_release": 10},
        )
        for published_at in (
            "2019-01-01T10:00Z",
            "2019-01-01T10:00:00,5Z",
            "20190101T100000Z",
            "20190102T01+0200",
        )
    ),
    (
        make_videos("2019-1-11", ("Trailer", "2019-01-01T23:30:00Z")),
        {"days_trailer_before_release": None},
    ),
    (
        make_videos(
            "2019-01-11",
            ("Trailer", "2018"),
            ("Teaser", "2018-02-31T10:00:00Z"),
            ("Clip", "2018-01-01T00:00:00Z"),
        ),
        {"days_trailer_before_release": None, "num_videos": 3, "num_trailers": 1},
    ),
    (
        {
            "external_ids": {"imdb_id": "", "twitter_id": "x"},
            "spoken_languages": [{"iso_639_1": "EN"}, {}],
        },
        {
            "imdb_id": "",
            "has_imdb": 0,
            "social_media_presence": 1,
            "is_english": 0,
            "num_spoken_languages": 2,
        },
    ),
]


@pytest.fixture(scope="module")
def flattened(spark):
    rows = [make_fetch(i, i, document) for i, (document, _) in enumerate(DOCUMENTS)]
    return index_by_key(flatten_documents(make_dataframe(spark, rows, schemas.FETCH)))


@pytest.mark.parametrize("number", range(len(DOCUMENTS)))
def test_extracts_document_fields(flattened, number):
    expected = DOCUMENTS[number][1]
    assert {name: flattened[number][name] for name in expected} == expected


def test_invalid_responses_are_quarantined_without_replacing_valid_documents(
    spark, tmp_path
):
    valid = [
        make_fetch(2, 1, {"title": "Right"}, hour=1),
        make_fetch(1, 1, {"title": "Tied"}, hour=1),
        make_fetch(3, 1, {"budget": 5}),
    ]
    malformed = [
        make_fetch(10 + i, 1, body, hour=2) for i, body in enumerate(MALFORMED_BODIES)
    ]
    failed = [
        make_fetch(4, 1, {"title": "Wrong"}, hour=2, status=203),
        make_fetch(5, 2, None, status=None),
    ]
    films_df = collect.flatten(
        make_dataframe(spark, 2 * (valid + malformed + failed), schemas.FETCH),
        str(tmp_path),
    )

    assert films_df.select("id", "title", "budget").collect() == [(1, "Right", 0)]
    quarantined_rows = (
        read_table(spark, f"{tmp_path}/quarantine")
        .select("fetch_id", "reason")
        .collect()
    )
    expected = [
        (4, "http_error"),
        (5, "timeout"),
        *((row["fetch_id"], "bad_document") for row in malformed),
    ]
    assert sorted(quarantined_rows) == expected


def test_reads_documents_from_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.json").write_text(
        json.dumps({"id": 5, "title": "Spread out"}, indent=2)
    )
    (tmp_path / "in/cut.json").write_text('{"id": 6, "title": "Cut off for the te')
    films_df = collect.flatten(
        read_document_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    assert films_df.select("id", "title").collect() == [(5, "Spread out")]
    (rejected,) = read_table(spark, f"{tmp_path}/out/quarantine").collect()
    assert rejected.file_path.endswith("cut.json")


def test_candidate_is_assigned_first_matching_strategy(spark):
    listings = [
        make_listing(1, popularity=None),
        make_listing(2),
        make_listing(2),
        make_listing(3, video=True, release_date=date(2024, 12, 31)),
        make_listing(4, video=True, release_date=date(2010, 1, 1)),
        make_listing(5, video=True, release_date=date(2005, 1, 1), revenue=0),
        make_listing(6, video=True, release_date=None),
        make_listing(7, adult=True),
        make_listing(8, original_language="EN"),
        make_listing(9, vote_count=None),
    ]
    candidates_df = candidates.choose_candidates(
        make_dataframe(spark, listings, schemas.LISTING)
    ).orderBy("fetch_order")
    assert candidates_df.collect() == [
        (2, 1, 1),
        (1, 1, 2),
        (4, 2, 3),
        (3, 2, 4),
        (5, 3, 5),
        (6, 4, 6),
    ]


def test_collection_logs_summary_and_overwrites_previous_run(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "reelcast")
    listings_df = make_dataframe(spark, [make_listing(1)], schemas.LISTING)
    complete_fetches = [
        make_fetch(1, 1, {"budget": 5, "revenue": 3}),
        make_fetch(2, 2, {"budget": 5, "revenue": 9}),
    ]
    collect.collect(
        listings_df,
        make_dataframe(spark, complete_fetches, schemas.FETCH),
        str(tmp_path),
    )
    assert read_films(spark, f"{tmp_path}/films_csv").select(
        "id", "revenue"
    ).collect() == [(1, 3)]
    assert "Collected 1 films" in caplog.text and "'flop': 1" in caplog.text

    fetch_without_revenue = make_fetch(3, 1, {"budget": 5}, hour=1)
    assert collect.collect(
        listings_df,
        make_dataframe(
            spark, [*complete_fetches, fetch_without_revenue], schemas.FETCH
        ),
        str(tmp_path),
    ).isEmpty()
    assert read_films(spark, f"{tmp_path}/films_csv").collect() == []
    assert "No film was collected" in caplog.text


def test_funnel_has_a_row_for_every_strategy(spark):
    listings_df = make_dataframe(
        spark, [make_listing(film_id) for film_id in range(1, 6)], schemas.LISTING
    )
    rows = [
        make_fetch(1, 2, None, status=None),
        make_fetch(2, 3, {}),
        make_fetch(3, 4, {"budget": 5, "revenue": 5}),
        make_fetch(4, 5, {"budget": 5, "revenue": 4}),
        make_fetch(5, 5, "{}", hour=1),
    ]
    funnel_df = progress.build_collection_funnel(
        listings_df, make_dataframe(spark, rows, schemas.FETCH)
    )
    assert sorted(funnel_df.collect()) == [
        (1, 5, 4, 3, 2, 1),
        *((strategy, 0, 0, 0, 0, 0) for strategy in (2, 3, 4)),
    ]


def test_only_timeouts_are_retried(spark):
    listings_df = make_dataframe(
        spark,
        [make_listing(film_id) for film_id in (1, 1, 2, 3, 4, 5)],
        schemas.LISTING,
    )
    attempts = [(1, 2), (1, 2), (2, 2), (3, 3), (4, 3), (5, 3)]
    rows = [
        *(make_fetch(*attempt, None, status=None) for attempt in attempts),
        make_fetch(6, 4, None, status=404),
    ]
    collected_df = make_dataframe(spark, [make_film(5)], schemas.FILM)
    pending_df = progress.get_pending_fetches(
        listings_df, make_dataframe(spark, rows, schemas.FETCH), collected_df
    )
    assert sorted(pending_df.select("id", "attempts").collect()) == [(1, 0), (2, 2)]


def test_snapshot_cutoff_is_utc_midnight_of_latest_release_date(spark):
    rows = [
        make_fetch(1, 1, {"release_date": "2024-01-01", "budget": 1}, hour=1),
        make_fetch(2, 1, {"release_date": "TBA", "budget": 2}, hour=47.999),
        make_fetch(3, 1, {"release_date": "2024-01-03", "budget": 3}, hour=48),
        make_fetch(4, 2, {"release_date": "2030-01-01"}),
        make_fetch(5, 2, {"release_date": "TBA"}, hour=30),
    ]
    snapshots_df = revisions.get_latest_before_release(
        make_dataframe(spark, rows, schemas.FETCH)
    )
    assert snapshots_df.select(
        "id", "release_date", "fetch_id", "budget"
    ).collect() == [(1, date(2024, 1, 3), 2, 2)]


def test_growth_for_frequently_fetched_film(spark):
    frequent_fetches = [
        make_fetch(fetch_id, 1, {"revenue": 500 - fetch_id // 3}, hour=fetch_id // 2)
        for fetch_id in range(600)
    ]
    rows = [
        *frequent_fetches,
        *frequent_fetches[:50],
        make_fetch(900, 2, {}),
        make_fetch(900, 2, {}),
    ]
    growth_df = revisions.compute_growth_between_fetches(
        make_dataframe(spark, rows, schemas.FETCH)
    )
    assert growth_df.collect() == [(1, 600, 199, -199, 0, 0, 0)]
