"""Build document row keys, select group representatives, and join the results back to the full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from reelcast.operators.joins import lookup
from reelcast.sources.workspace import materialize


def row_key(*extra_key_cols: str) -> Column:
    """Build a composite key of ``doc_id`` and a 128-bit text hash to distinguish rows with null or duplicate ids."""
    return struct(
        "doc_id",
        xxhash64("text").alias("high"),
        xxhash64(lit(1), "text").alias("low"),
        *extra_key_cols,
    )


def select_representatives(
    members: DataFrame, group_col: str, prefer: Sequence[Column] = ()
) -> DataFrame:
    """Select one row per ``group_col`` value and add ``keep_id``, ``group_size`` and ``kept`` to all rows.

    ``members`` holds narrow rows with ``doc_id`` and ``row_key``. The first row in ascending order of ``prefer``,
    then id (nulls last), is selected. Among identical rows, exactly one is kept. Groups can be any size.
    """
    members = materialize(
        members.withColumn("_serial", monotonically_increasing_id()), "members"
    )
    sort_key = struct(*prefer, isnull("doc_id"), "doc_id", "row_key", "_serial")
    representatives = members.groupBy(group_col).agg(
        F.min(sort_key).alias("winner"), count("*").alias("group_size")
    )
    representatives = representatives.select(
        group_col,
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        col("winner._serial").alias("_winner"),
    )
    joined = lookup(members, representatives, [group_col], spread_by=["_serial"])
    return joined.withColumn("kept", col("_serial") == col("_winner")).drop(
        "_serial", "_winner"
    )


def attach_documents(
    decisions: DataFrame, docs: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Join ``docs`` as a ``document`` struct onto ``decisions``, which must be unique on ``row_key(*extra_key_cols)``.

    Documents are deduplicated by key, keeping the row whose other columns sort first.
    """
    # Match the key types exactly: even a nullability mismatch would add a cast to the join and a second shuffle.
    join_key = row_key(*extra_key_cols).cast(decisions.schema["row_key"].dataType)
    keyed_docs = docs.select(join_key.alias("row_key"), struct("*").alias("document"))
    dedup_window = Window.partitionBy("row_key").orderBy(
        col("document").dropFields("text").cast("string")
    )
    deduplicated = (
        keyed_docs.withColumn("_place", row_number().over(dedup_window))
        .filter("_place = 1")
        .drop("_place")
    )
    return deduplicated.join(decisions, "row_key")


def filter_kept_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``decisions`` marks as ``kept``, preserving all columns."""
    return attach_documents(decisions.filter("kept").select("row_key"), docs).select(
        "document.*"
    )
