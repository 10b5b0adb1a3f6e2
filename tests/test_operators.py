"""Compare the generic operators with plain Python on skewed data with one hot key and one very frequent value."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, explode, lit, sequence

from reelcast.operators.joins import lookup, filter_by_keys
from reelcast.operators.moments import compute_moments_by_group
from reelcast.operators.ranking import (
    distinct_top_n_candidates,
    get_latest_per_key,
    top_n_per_group,
)
from reelcast.operators.running import with_lag, with_prior_sums
from reelcast.operators.segments import SEGMENT_COLUMN, SegmentBoundaries
from reelcast.operators.tasks import tree_sum_by_key, ship_package
from reelcast.sources.tables import create_small_dataframe
from tests.builders import START_TIME

_rng = random.Random(7)
ROWS = [
    (
        row_id,
        _rng.choice(
            ["hot", "hot", None, "", 'qu"ote\n🎬', f"rare {_rng.randrange(60)}"]
        ),
        _rng.choice([5, _rng.randrange(40)]),
        _rng.randrange(-50, 1000),
    )
    for row_id in range(1500)
]


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(
        spark, ROWS, "id long, name string, day int, amount long"
    ).repartition(5)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("group", [["name"], []])
def test_prior_sums(rows, group, strict):
    result = with_prior_sums(
        rows,
        {"sum": col("amount")},
        group=group,
        order=["day"],
        tiebreak=["id"],
        strict=strict,
    )
    expected = {
        row_id: sum(
            amount
            for other_id, other_name, other_day, amount in ROWS
            if (other_name == name or not group)
            and (other_day, other_id) < (day, -1 if strict else row_id)
        )
        for row_id, name, day, _ in ROWS
    }
    assert dict(result.select("id", "sum").collect()) == expected
    assert result.columns == [*rows.columns, "sum"]


def test_prior_sums_when_no_group_needs_splitting(spark):
    df = spark.range(2000).withColumns({"name": col("id") % 1000, "day": lit(1)})
    assert SegmentBoundaries.of(df, ["name"], ["id"]).cut_count == 0
    result = with_prior_sums(
        df, {"before": lit(1)}, group=["name"], order=["day"], tiebreak=["id"]
    )
    assert dict(result.select("id", "before").collect()) == {
        row_id: row_id // 1000 for row_id in range(2000)
    }


@pytest.mark.parametrize("size", [0, 1, 2])
def test_prior_sums_on_empty_and_small_inputs(spark, size):
    df = spark.range(size).withColumn("day", lit(1))
    result = with_prior_sums(
        df, {"before": lit(1)}, group=[], order=["day"], tiebreak=["id"]
    )
    assert sorted(row.before for row in result.collect()) == list(range(size))


def test_segments_split_skewed_key_and_value(rows):
    segmented_df = SegmentBoundaries.of(rows, ["name"], ["day", "id"]).assign(rows)
    sizes = Counter((row.name, row[SEGMENT_COLUMN]) for row in segmented_df.collect())
    assert max(sizes.values()) < len(ROWS) / 8


def test_lag_orders_timestamps_with_microsecond_precision(spark):
    records = [
        (row_id, name, START_TIME + timedelta(microseconds=row_id), amount)
        for row_id, name, _, amount in ROWS
    ]
    df = create_small_dataframe(
        spark, records, "id long, name string, at timestamp, amount long"
    )
    result = with_lag(df, {"before": col("amount")}, group=["name"], order=["at"])
    last_amounts, expected = {}, {}
    for row_id, name, _, amount in ROWS:
        expected[row_id], last_amounts[name] = last_amounts.get(name), amount
    assert dict(result.select("id", "before").collect()) == expected


def test_latest_per_key_preserves_all_columns(rows):
    expected = {row[1]: row for row in sorted(ROWS, key=lambda row: (row[2], row[0]))}
    latest_df = get_latest_per_key(rows, ["name"], ["day", "id"]).select(*rows.columns)
    assert {row.name: tuple(row) for row in latest_df.collect()} == expected


def test_top_n_candidates_include_top_rows_despite_duplicates(rows):
    order = [desc("amount"), "id"]
    duplicated_df = rows.withColumn(
        "copy", explode(sequence(lit(0), col("id") % 20))
    ).drop("copy")
    top_df = top_n_per_group(
        distinct_top_n_candidates(duplicated_df, ["name"], order, 7), ["name"], order, 7
    )
    sorted_rows = sorted(ROWS, key=lambda row: (-row[3], row[0]))
    groups = (
        [row for row in sorted_rows if row[1] == name]
        for name in {row[1] for row in ROWS}
    )
    assert sorted(top_df.collect()) == sorted(
        (*row, rank) for group in groups for rank, row in enumerate(group[:7], 1)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_matches_standard_join(spark, rows, how):
    dim_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("rare 3", 3), ("unused", 4)],
        "name string, tag int",
    )
    result = lookup(rows, dim_df, ["name"], spread_by=["id"], how=how)
    assert Counter(result.collect()) == Counter(
        rows.join(dim_df, "name", how).collect()
    )


@pytest.mark.parametrize(
    "options", [{}, {"max_bytes": 0}, {"max_bytes": 0, "spread_by": ["id"]}]
)
def test_filter_by_keys_below_and_above_broadcast_threshold(spark, rows, options):
    keys_df = create_small_dataframe(spark, [("hot",), ("rare 3",)], "name string")
    matched_ids = sorted(
        row.id for row in filter_by_keys(rows, keys_df, **options).collect()
    )
    assert matched_ids == [
        row_id for row_id, name, _, _ in ROWS if name in ("hot", "rare 3")
    ]


def test_moments_are_numerically_stable_for_large_means(spark):
    matrix = np.random.default_rng(1).normal([1e9, 0.0], 1.0, (400, 2))
    df = create_small_dataframe(
        spark,
        [(n % 3, *pair) for n, pair in enumerate(matrix.tolist())],
        "g int, x double, y double",
    )
    moments_by_group = compute_moments_by_group(
        df.repartition(40), ["x", "y"], col("g")
    )
    assert sorted(moments_by_group) == [0, 1, 2]
    for group, moments in moments_by_group.items():
        assert moments.count == len(matrix[group::3])
        np.testing.assert_allclose(
            moments.comoment / moments.count,
            np.cov(matrix[group::3].T, bias=True),
            atol=1e-6,
        )


def test_tree_sum_by_key_aggregates_across_multiple_levels(spark):
    ship_package(spark)
    partials = spark.sparkContext.parallelize(range(11), 11).flatMap(
        lambda n: [(0, n), (1, 1), (4, n * n)]
    )
    assert dict(tree_sum_by_key(partials, 3, fan_in=2).collect()) == {
        0: 55,
        1: 11,
        4: 385,
    }
