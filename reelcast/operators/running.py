"""Running aggregates over the preceding rows of a group, without sorting a whole group in one task.

Each segment of the sort order (see :mod:`reelcast.operators.segments`) is aggregated independently.
A group's prefix aggregates from earlier segments are joined in from a table with one row per
segment boundary. The input is shuffled once but scanned several times, so an expensive input
should be materialized first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, get, struct, when

from reelcast.functions.columns import matches_struct, alias_columns, or_default
from reelcast.operators.segments import SEGMENT_COLUMN, SegmentBoundaries


def with_prior_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    *,
    group: Sequence[str],
    order: Sequence[str],
    tiebreak: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Add a column for each entry of ``sums``, summed over the group's preceding rows (0 if there are none).

    Ties in ``order`` are broken by ``tiebreak``, which must be unique among tied rows. With ``strict``, tied
    rows are excluded from each other's sums; the values should then be integers or decimals.
    """
    segments = SegmentBoundaries.of(df, group, [*order, *tiebreak])
    if not strict:
        return _with_running_aggregates(
            df, segments, [_RunningAggregateSpec(group, sums)], F.sum, _null_safe_add
        )
    tied_sums = {f"_tied_{name}": value for name, value in sums.items()}
    sums_df = _with_running_aggregates(
        df,
        segments,
        [
            _RunningAggregateSpec(group, sums),
            _RunningAggregateSpec([*group, *order], tied_sums),
        ],
        F.sum,
        _null_safe_add,
    )
    return sums_df.withColumns(
        {name: col(name) - col(f"_tied_{name}") for name in sums}
    ).drop(*tied_sums)


def with_lag(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add each of ``values`` from the group's previous row, like ``lag``. ``order`` must have no ties."""
    keyed_values = {
        name: struct(*order, value.alias("_value")) for name, value in values.items()
    }
    lagged_df = _with_running_aggregates(
        df,
        SegmentBoundaries.of(df, group, order),
        [_RunningAggregateSpec(group, keyed_values)],
        F.max,
        coalesce,
    )
    return lagged_df.withColumns({name: col(name)["_value"] for name in values})


class _RunningAggregateSpec(NamedTuple):
    """Values to aggregate over rows partitioned by ``scope``, a prefix of the sort columns."""

    scope: Sequence[str]
    values: Mapping[str, Column]


def _null_safe_add(inside: Column, prefix: Column) -> Column:
    return or_default(inside) + or_default(prefix)


def _with_running_aggregates(
    df: DataFrame,
    segments: SegmentBoundaries,
    specs: Sequence[_RunningAggregateSpec],
    aggregate: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each aggregate over the preceding rows in the segment, merged with the prefix from earlier segments."""
    result_df = segments.assign(df)
    for scope, values in specs:
        preceding_window = (
            Window.partitionBy(SEGMENT_COLUMN, *scope)
            .orderBy(*[*segments.group, *segments.order][len(scope) :])
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        result_df = result_df.withColumns(
            {
                name: aggregate(value).over(preceding_window)
                for name, value in values.items()
            }
        )

    merged_aggs = {}
    for scope, values in specs:
        in_boundary_scope = matches_struct(col("_cut"), scope)
        merged_aggs |= {
            name: merge(col(name), when(in_boundary_scope, col("_carried")[name]))
            for name in values
        }
    prefixes_df = broadcast(_compute_segment_prefixes(df, segments, specs, aggregate))
    return result_df.join(prefixes_df, SEGMENT_COLUMN, "left").select(
        *df.columns, *alias_columns(merged_aggs)
    )


def _compute_segment_prefixes(
    df: DataFrame,
    segments: SegmentBoundaries,
    specs: Sequence[_RunningAggregateSpec],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    """Return each segment's lower boundary and the cumulative aggregates up to it, within that boundary's scopes."""
    segment_aggs, cumulative_aggs = {}, {}
    for scope, values in specs:
        scope_window = Window.partitionBy(
            *(col("_cut")[name] for name in scope)
        ).orderBy(SEGMENT_COLUMN)
        for name, value in values.items():
            segment_aggs[name] = aggregate(
                when(matches_struct(col("_cut"), scope), value)
            )
            cumulative_aggs[name] = aggregate(col(name)).over(scope_window)

    upper_boundary = get(segments.cuts, col(SEGMENT_COLUMN))
    return (
        segments.assign(df.filter(segments.is_in_cut_group))
        .withColumn("_cut", upper_boundary)
        .groupBy(SEGMENT_COLUMN)
        .agg(*alias_columns(segment_aggs))
        .withColumn("_cut", upper_boundary)
        .withColumn("_carried", struct(*alias_columns(cumulative_aggs)))
        .select((col(SEGMENT_COLUMN) + 1).alias(SEGMENT_COLUMN), "_cut", "_carried")
    )
