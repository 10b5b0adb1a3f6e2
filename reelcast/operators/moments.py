"""Single-pass means and co-moments of many columns: the sufficient statistics for a least-squares fit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id

from reelcast.functions.columns import double_array
from reelcast.operators.tasks import as_matrix, ship_package

_SUMMARY_SCHEMA = (
    "part int, group int, count long, mean array<double>, comoment array<double>, "
    "low array<double>, high array<double>"
)
_NUM_MERGE_TASKS = 32


@dataclass(frozen=True)
class Moments:
    """Per-column mean, minimum and maximum, and pairwise co-moments (sums of products of deviations)."""

    count: int
    mean: np.ndarray
    comoment: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the column moments of a non-empty matrix."""
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.comoment
            + other.comoment
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def compute_moments_by_group(
    df: DataFrame, columns: Sequence[str], group: Column
) -> dict[int, Moments]:
    """Compute the moments of non-null ``columns`` for each value of the low-cardinality integer ``group``.

    Each input partition emits one summary per group. A fixed number of tasks merge these, so the
    amount of data collected to the driver does not depend on the number of rows or partitions.
    """
    ship_package(df.sparkSession)
    summaries_df = (
        df.select(spark_partition_id(), group.cast("int"), double_array(columns))
        .toDF("part", "group", "values")
        .mapInArrow(_summarise_partition, _SUMMARY_SCHEMA)
        .groupBy(col("part") % _NUM_MERGE_TASKS)
        .applyInArrow(_merge_summaries, _SUMMARY_SCHEMA)
    )
    return _merge_moments_by_group(_decode_summaries(summaries_df.toArrow()))


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id, totals = 0, {}
    for batch in batches:
        partition_id, groups, matrix = (
            batch["part"][0].as_py(),
            batch["group"].to_numpy(),
            as_matrix(batch["values"]),
        )
        batch_moments = [
            (int(group), Moments.of(matrix[groups == group]))
            for group in np.unique(groups)
        ]
        totals = _merge_moments_by_group([*totals.items(), *batch_moments])
    if totals:
        yield from _encode_summaries(partition_id, totals).to_batches()


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    return _encode_summaries(
        min(summaries["part"].to_pylist()),
        _merge_moments_by_group(_decode_summaries(summaries)),
    )


def _merge_moments_by_group(
    summaries: Iterable[tuple[int, Moments]],
) -> dict[int, Moments]:
    totals: dict[int, Moments] = {}
    for group, moments in summaries:
        totals[group] = totals[group] + moments if group in totals else moments
    return totals


def _encode_summaries(partition_id: int, totals: dict[int, Moments]) -> pa.Table:
    return pa.table(
        {
            "part": pa.array([partition_id] * len(totals), pa.int32()),
            "group": pa.array(list(totals), pa.int32()),
            "count": [moments.count for moments in totals.values()],
            "mean": [moments.mean for moments in totals.values()],
            "comoment": [moments.comoment.ravel() for moments in totals.values()],
            "low": [moments.low for moments in totals.values()],
            "high": [moments.high for moments in totals.values()],
        }
    )


def _decode_summaries(summaries: pa.Table) -> Iterator[tuple[int, Moments]]:
    """Yield summaries in partition order, so floating-point rounding does not depend on task completion order."""
    for row in summaries.sort_by("part").to_pandas().to_dict("records"):
        comoment = row["comoment"].reshape(len(row["mean"]), -1)
        yield row["group"], Moments(
            row["count"], row["mean"], comoment, row["low"], row["high"]
        )
