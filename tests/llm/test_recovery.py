"""Test that query results can be recomputed after executors lose their shuffle output."""

import pytest

from reelcast.llm import queries
from tests.llm.corpus import to_multiset


def map_output_tracker(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()


def count_shuffle_outputs(spark) -> int:
    statuses = map_output_tracker(spark).shuffleStatuses().valuesIterator()
    output_count = 0
    while statuses.hasNext():
        output_count += statuses.next().numAvailableMapOutputs()
    return output_count


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.repeated_passages,
    ],
)
def test_results_are_recomputed_after_shuffle_output_loss(
    spark, data_root, no_automatic_broadcast, query
):
    result_df = query(spark, str(data_root / "sf0.001"))
    expected = to_multiset(result_df)
    sc = spark.sparkContext
    map_output_tracker(spark).removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    assert count_shuffle_outputs(spark) == 0
    assert to_multiset(result_df) == expected and count_shuffle_outputs(spark) > 0
