"""Test secret scanning. All credentials in this file are synthetic test data."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit

from reelcast.llm.secret_scan import (
    ScanSettings,
    find_candidates,
    fit_secret_model,
    score_candidates,
)
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows, random_text

SCHEMA = "doc_id long, text string, path string"
FAKE_SECRET = "Zk3qP9vXw2LmT8rB5nYc"


def make_labelled_candidates(spark, seed):
    """Build candidates with even IDs labelled as secrets. Each false positive type differs from a secret in one respect."""
    rng, rows = random.Random(seed), []
    for doc_id in range(800):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits * 2, k=rng.randint(20, 40))
        )
        false_positives = [
            (f"checksum = '{key}'", "src/app.py"),
            (f"token = '{key}'", "tests/fixtures.py"),
            (
                f"token = 'your_{rng.choice(['api', 'secret', 'access'])}_token_here_{doc_id}'",
                "src/app.py",
            ),
            (f"token = '{'X' * rng.randint(20, 40)}'", "src/app.py"),
        ]
        snippet, path = (
            rng.choice(false_positives)
            if doc_id % 2
            else (f"token = '{key}'", "src/app.py")
        )
        rows.append(
            (doc_id, f"{random_text(rng, 5)} {snippet} {random_text(rng, 5)}", path)
        )
    return find_candidates(make_documents(spark, rows, SCHEMA)).withColumn(
        "is_secret", col("doc_id") % 2 == 0
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(
        make_labelled_candidates(spark, seed=13), ScanSettings(max_rows=600)
    )


def test_model_rejects_false_positives_in_unseen_candidates(spark, model):
    predictions = score_candidates(
        make_labelled_candidates(spark, seed=14), model
    ).collect()
    assert len(predictions) == 800 and all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.is_secret == (row.doc_id % 2 == 0) for row in predictions) >= 790


def test_scan_plan_has_no_python_udfs(spark, model, capsys):
    score_candidates(make_labelled_candidates(spark, seed=14), model).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "UDF"))


def test_finds_candidates_and_offsets_in_edge_case_rows(spark, model):
    long_text = "é " * 200_000 + FAKE_SECRET
    rows = [(*row, "odd") for row in edge_case_rows()] + [(1, long_text, "a")] * 2
    rows += [(None, f'password="hunter2hunter" then {FAKE_SECRET}, size: 12', None)]
    scored_df = score_candidates(
        find_candidates(make_documents(spark, rows, SCHEMA)), model
    )
    assert to_multiset(scored_df, "doc_id", "start", "value", "after") == {
        (1, 400_000, FAKE_SECRET, ""): 1,
        (None, 10, "hunter2hunter", '" then '): 1,
        (None, 30, FAKE_SECRET, ", size: 12"): 1,
    }
    assert scored_df.filter("score IS NULL").isEmpty()


def test_reports_all_candidates_without_training_labels(spark):
    empty_df = find_candidates(make_documents(spark, [], SCHEMA))
    untrained_model = fit_secret_model(empty_df.withColumn("is_secret", lit(True)))
    assert score_candidates(empty_df, untrained_model).isEmpty()
    assert (
        score_candidates(
            find_candidates(make_documents(spark, [(1, FAKE_SECRET, "a")], SCHEMA)),
            untrained_model,
        )
        .first()
        .is_secret
    )
