"""Latest-row and top-n selection. All operators reduce within each input partition before shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

Ordering = Sequence[Column | str]


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Null versions are treated as oldest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*")


def top_n(df: DataFrame, order: Ordering, n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based ``rank``. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Ordering, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a one-based ``rank``.

    Spark keeps only ``n`` rows per group and input partition before the shuffle, so even a very large
    group shuffles little data.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def distinct_top_n_candidates(
    df: DataFrame, group: Sequence[str], order: Ordering, n: int
) -> DataFrame:
    """Return a deduplicated superset of each group's top ``n`` rows. Only duplicates may tie in ``order``.

    A plain ``distinct`` would shuffle the whole table; here each input partition emits only its top ``n`` per group.
    """
    local_rank = dense_rank().over(
        Window.partitionBy("_partition", *group).orderBy(*order)
    )
    ranked_df = df.withColumn("_partition", spark_partition_id()).withColumn(
        "_place", local_rank
    )
    return ranked_df.filter(col("_place") <= n).select(*df.columns).distinct()
