"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import pyarrow.parquet as pq
import pytest

from reelcast.queries import statements
from reelcast.queries.index import QUERIES
from reelcast.sources.tables import INPUT_SCHEMAS
from tests.builders import write_parquet
from tests.comparing import assert_same_rows, run_sql, run_reference_sql

QUERIES_WITH_SQL = sorted(statements.names() & QUERIES.keys())

# Each statement introduces skew by assigning the same keys and values to a third of the table's rows.
SKEW_SQL = {
    "films": """
        SELECT * REPLACE (
            'House' AS director_name, 'Star' AS actor_1_name, 'Star' AS actor_3_name,
            '2019-01-01' AS release_date, 50000000::BIGINT AS budget, 70000000::BIGINT AS revenue
        )
        FROM films WHERE id % 3 = 0
        UNION ALL FROM films WHERE id % 3 > 0
    """,
    "film_updates": """
        SELECT * REPLACE (if(update_id % 3 = 0, (SELECT min(id) FROM films WHERE id % 3 = 0), id) AS id)
        FROM film_updates
    """,
    "film_fetches": """
        SELECT * REPLACE (if(fetch_id % 3 = 0, min(film_id) OVER (), film_id) AS film_id) FROM film_fetches
    """,
    "scenarios": """
        SELECT * REPLACE ('House' AS director, ['Star', 'Star'] AS actors, 50000000::BIGINT AS budget)
        FROM scenarios WHERE scenario_id % 3 = 0
        UNION ALL FROM scenarios WHERE scenario_id % 3 > 0
    """,
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_on_sample_tables(spark, data_root, folder, name):
    data_dir = data_root / folder
    if folder == "odd" and not data_dir.exists():
        pytest.skip("The tables with extra nulls and repeats are optional.")
    assert_same_rows(
        QUERIES[name](spark, str(data_dir)), run_reference_sql(name, data_dir)
    )


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("skewed")
    for table, sql in SKEW_SQL.items():
        pq.write_table(run_sql(sql, data_root / "sf0.01"), tmp_dir / f"{table}.parquet")
    return tmp_dir


@pytest.mark.parametrize(
    "name",
    [
        "build_model_table",
        "strict_prior_history",
        "billed_cast_history",
        "refresh_history_features",
        "dataset_summary",
        "genre_year_performance",
        "film_revenue_percentiles",
        "document_growth",
        "pre_release_snapshot",
        "scenario_talent_features",
        "similar_films",
        "scenario_budget_forecast",
    ],
)
def test_matches_sql_on_skewed_tables(spark, skewed_dir, name):
    assert_same_rows(
        QUERIES[name](spark, str(skewed_dir)), run_reference_sql(name, skewed_dir)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("empty")
    for table, schema in INPUT_SCHEMAS.items():
        write_parquet([], schema, tmp_dir / f"{table}.parquet")
    return tmp_dir


@pytest.mark.parametrize(
    "name, rows",
    [
        ("collection_funnel", 4),
        ("factor_evidence", 10),
        ("feature_target_correlation", 108),
        ("scenario_feature_drift", 103),
        ("document_growth", 0),
        ("export_films_csv", 0),
        ("refresh_history_features", 0),
        ("film_revenue_percentiles", 0),
        ("yearly_backtest", 0),
        ("align_scenario_features", 0),
        ("similar_films", 0),
        ("stream_film_documents", 0),
        ("stream_fetch_outcomes", 0),
        ("stream_person_profiles", 0),
    ],
)
def test_row_count_on_empty_tables(spark, empty_dir, name, rows):
    assert len(QUERIES[name](spark, str(empty_dir)).collect()) == rows
