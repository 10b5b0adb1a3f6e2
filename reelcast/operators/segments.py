"""Split large groups into similarly sized segments of the sort order, regardless of data skew.

A window over ``(segment, group)`` distributes a large group across many tasks, whereas a window over
``group`` would sort it in a single task. Unlike a range partition id, a row's segment depends only on
its values, so it is consistent across query plan branches and task retries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reelcast.session import get_shuffle_partitions

SEGMENT_COLUMN = "_segment"

_SEGMENTS_PER_TASK = 2
_MIN_SEGMENTS, _MAX_SEGMENTS = 16, 2**14
_SAMPLES_PER_SEGMENT = 16
_MIN_ROWS_PER_SAMPLE = 4
_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SegmentBoundaries:
    """The sorted boundary rows at which groups are split. Each is the inclusive upper bound of its segment."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: Column
    cut_count: int
    is_in_cut_group: Column

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> SegmentBoundaries:
        """Choose boundaries from a bounded sample of rows. ``order`` must have no ties within a group.

        The choice of boundaries affects only load balancing, never the results.
        """
        sort_keys_df = df.select(*group, *order)
        target_segments = min(
            max(
                _SEGMENTS_PER_TASK * get_shuffle_partitions(df.sparkSession),
                _MIN_SEGMENTS,
            ),
            _MAX_SEGMENTS,
        )
        stride = max(
            sort_keys_df.count() // (target_segments * _SAMPLES_PER_SEGMENT),
            _MIN_ROWS_PER_SAMPLE,
        )
        group_hash = f"xxhash64({', '.join(f'`{name}`' for name in group) or 0})"

        # JSON lets the boundaries be embedded in the plan as a single literal, instead of one call per value.
        sample_struct = struct(
            struct("*").alias("position"), expr(group_hash).alias("group")
        )
        sampled_df = sort_keys_df.filter(
            pmod(xxhash64(*sort_keys_df.columns), lit(stride)) == 0
        )
        samples = json.loads(
            sampled_df.agg(
                to_json(sort_array(collect_set(sample_struct)), _LOSSLESS_JSON)
            ).first()[0]
        )
        samples_per_group = Counter(sample["group"] for sample in samples)
        candidates = samples[_SAMPLES_PER_SEGMENT - 1 :: _SAMPLES_PER_SEGMENT]
        boundaries = [
            sample
            for sample in candidates
            if samples_per_group[sample["group"]] > _SAMPLES_PER_SEGMENT
        ]

        boundaries_json = json.dumps([boundary["position"] for boundary in boundaries])
        hash_literals = {f"{boundary['group']}L" for boundary in boundaries}
        return cls(
            group=tuple(group),
            order=tuple(order),
            cuts=from_json(
                lit(boundaries_json), ArrayType(sort_keys_df.schema), _LOSSLESS_JSON
            ),
            cut_count=len(boundaries),
            is_in_cut_group=(
                expr(f"{group_hash} IN ({', '.join(sorted(hash_literals))})")
                if boundaries
                else lit(False)
            ),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's segment id: the number of boundaries that sort before it.

        The binary search is unrolled into one projection per step, which keeps it in generated code.
        """
        if not self.cut_count:
            return df.withColumn(SEGMENT_COLUMN, lit(0))
        segment_id = col(SEGMENT_COLUMN)
        df = df.withColumns(
            {"_position": struct(*self.group, *self.order), SEGMENT_COLUMN: lit(0)}
        )
        for bit in reversed(range(self.cut_count.bit_length())):
            is_after_boundary = get(self.cuts, segment_id + (2**bit - 1)) < col(
                "_position"
            )
            df = df.withColumn(
                SEGMENT_COLUMN,
                segment_id + when(is_after_boundary, 2**bit).otherwise(0),
            )
        # The explode blocks predicate pushdown on the segment id, which would double the predicate's size at every step.
        return df.withColumn(SEGMENT_COLUMN, explode(array(segment_id))).drop(
            "_position"
        )
