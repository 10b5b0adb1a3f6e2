"""Mix sources to target weights by capped water-filling.

A word budget is allocated by weight. Each source is capped at ``max_epochs`` times its size, and any
shortfall is redistributed to the other sources. Every document is then repeated once per full epoch of its
source. For the fractional epoch, documents are sampled in a seeded random order until the target is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelcast.llm.rows import attach_documents, row_key
from reelcast.operators.running import with_prior_sums
from reelcast.session import get_shuffle_partitions
from reelcast.sources.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``weights`` maps source names to weights; unlisted sources get 0. If it is a sequence, weights are
    assigned round-robin to the sources in code point order, nulls last. ``budget`` is the output size
    as a multiple of the corpus size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: float = 3.0
    budget: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.max_epochs, self.budget) < 0:
            raise ValueError(
                "A mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns one row per input row: ``doc_id``, ``row_key``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, ``repeats`` and ``taken`` (size times repeats). A source's sampled word count
    is within half a document of its target. If the budget exceeds the combined caps, sources stop at their caps.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and are never sampled; long
    texts are not truncated. Duplicate rows and null ids count like any other row. The result depends on the seed
    and the rows, not on row order or partitioning. Other columns are not read, and empty input returns no rows.
    """
    # Range-bucket the random sort key so that no single task sorts an entire source.
    bucket_bits = (
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    size = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    doc_sizes = docs.select(
        row_key("source").alias("row_key"),
        _source_key().alias("origin"),
        size.alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes").withColumn(
        "draw", xxhash64(lit(settings.seed), "row_key")
    )
    doc_sizes = doc_sizes.withColumn("band", shiftright("draw", 64 - bucket_bits))

    buckets = materialize(
        doc_sizes.groupBy("origin", "band").agg(F.sum("size").alias("band_size")),
        "bands",
    )
    sources = buckets.groupBy("origin").agg(F.sum("band_size").alias("source_size"))
    bucket_offset = F.sum("band_size").over(
        Window.partitionBy("origin").orderBy("band")
    ) - col("band_size")
    buckets = buckets.join(
        _with_targets(_with_weights(sources, settings), settings), "origin"
    ).withColumn("before_band", bucket_offset)

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    full_epochs = floor(try_divide(target, source_size))
    running_window = (
        Window.partitionBy("origin", "band")
        .orderBy("draw", "row_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = col("before_band") + F.sum(size).over(running_window) - size / 2
    in_partial_epoch = midpoint < target - full_epochs * source_size
    repeats = when(size > 0, full_epochs + in_partial_epoch.cast("long")).otherwise(0)
    plan = doc_sizes.join(buckets, ["origin", "band"]).withColumn("repeats", repeats)
    sampled_words = (size * col("repeats")).alias("taken")
    return plan.select(
        "row_key.doc_id",
        "row_key",
        "origin.source",
        size,
        source_size,
        target,
        "repeats",
        sampled_words,
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the mixed corpus, repeating each row of ``docs`` as many times as :func:`plan_mix` specifies.

    ``repetition`` numbers a document's copies from 1 and overwrites any existing column of that name.
    """
    repeat_counts = (
        plan_mix(docs, settings)
        .filter("repeats > 0")
        .groupBy("row_key")
        .agg(F.sum("repeats").alias("repeats"))
    )
    sampled_docs = attach_documents(repeat_counts, docs.drop("repetition"), "source")
    return sampled_docs.select(
        "document.*", explode(sequence(lit(1), "repeats")).alias("repetition")
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts nulls last."""
    return struct(isnull("source").alias("is_null"), "source")


def _with_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    if isinstance(settings.weights, Mapping):
        weight = when(lit(False), 0.0)
        for name, value in settings.weights.items():
            weight = weight.when(col("origin.source").eqNullSafe(name), float(value))
        weight = weight.otherwise(0.0)
    else:
        sources = with_prior_sums(
            sources, {"place": lit(1)}, group=[], order=["origin"], tiebreak=[]
        )
        weight = get(
            lit([float(value) for value in settings.weights]),
            (col("place") % len(settings.weights)).cast("int"),
        )
    return materialize(
        sources.select("origin", "source_size", weight.alias("weight")), "sources"
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``target`` by water-filling: raise the level (words per unit weight) until no more sources hit their cap."""
    cap = col("source_size") * float(settings.max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(settings.budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(col("weight") * level, cap))
        level = next_level
