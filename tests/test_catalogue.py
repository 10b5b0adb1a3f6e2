"""Test catalogue reports that use approximations or numerical solvers against exact computations."""

import numpy as np
import pytest

from reelcast import schemas
from reelcast.catalogue import effects
from reelcast.queries import catalogue
from reelcast.queries.statements import render_statement
from tests.builders import make_film, make_dataframe
from tests.comparing import run_sql


def reference_effects(films: list[dict]) -> dict:
    films = [film for film in films if film["budget"] > 0 and film["revenue"] > 0]
    teams = [
        {("director", film["director_name"]), ("lead", film["actor_1_name"])}
        for film in films
    ]
    people = sorted({person for team in teams for person in team if person[1]})
    design = np.array([[person in team for person in people] for team in teams], float)
    log_returns = np.array(
        [np.log1p(film["revenue"]) - np.log1p(film["budget"]) for film in films]
    )
    coefficients = np.linalg.solve(
        design.T @ design + np.eye(len(people)),
        design.T @ (log_returns - log_returns.mean()),
    )
    return dict(zip(people, zip(design.sum(axis=0), np.exp(coefficients))))


def assert_effects(result_df, films):
    actual = result_df.collect()
    expected = reference_effects(films)
    assert len(actual) == len(expected)
    for role, name, film_count, multiplier in actual:
        assert film_count == expected[role, name][0]
        assert multiplier == pytest.approx(expected[role, name][1], rel=1e-3)


def test_talent_effects_on_sample_tables(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_effects(
        catalogue.talent_effects(spark, str(data_dir)),
        run_sql("FROM films", data_dir).to_pylist(),
    )


def test_talent_effects_with_director_skew_and_missing_names(spark):
    directors = ["House", "House", "Ada", None, "", "Bo"]
    leads = ["Ada", None, "", *map(str, range(40))]
    films = [
        make_film(
            film_id,
            director_name=directors[film_id % 6],
            actor_1_name=leads[film_id % 43],
            revenue=film_id**3,
        )
        for film_id in range(300)
    ]
    assert_effects(
        effects.estimate_talent_effects(make_dataframe(spark, films, schemas.FILM)),
        films,
    )


def test_approx_quantiles_are_within_rank_error(spark, data_root):
    data_dir = data_root / "sf0.1"
    films = run_sql(
        "SELECT budget, revenue FROM films WHERE budget > 0 AND revenue > 0", data_dir
    ).to_pandas()
    budget_ranges = {
        "low": (0, 15e6),
        "mid": (15e6, 1e8),
        "blockbuster": (1e8, np.inf),
        "all": (0, np.inf),
    }
    rows = catalogue.approx_revenue_quantiles(spark, str(data_dir)).collect()
    assert len(rows) == 4 * 7
    for tier, percentile, film_count, revenue in rows:
        revenues = np.sort(
            films.revenue[films.budget.between(*budget_ranges[tier], inclusive="left")]
        )
        assert film_count == len(revenues)
        ranks = np.flatnonzero(revenues == revenue) + 1
        assert (
            np.abs(ranks - percentile * film_count / 100).min()
            <= 0.001 * film_count + 1
        )


def test_approx_distinct_talent_is_close_to_exact_counts(spark, data_root):
    data_dir = data_root / "sf0.1"
    sql = f"""
        SELECT role, coalesce(year::TEXT, 'all') AS period, count(*) AS credits, count(DISTINCT name) AS people
        FROM (
            SELECT
                year(release_date) AS year,
                unnest(['director', 'actor', 'actor', 'actor']) AS role,
                unnest([director_name, actor_1_name, actor_2_name, actor_3_name]) AS name
            FROM ({render_statement("dated_films")})
        )
        WHERE name <> ''
        GROUP BY role, ROLLUP (year)
    """
    expected = sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    actual = sorted(catalogue.approx_distinct_talent(spark, str(data_dir)).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )
