"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the
``name`` column). Adjacent ids are paired and assigned new ids until one remains per document. Hashes only
partition the sort across tasks: ids come from comparing contents, so different texts never share an
identity. The text is shuffled once, and each subsequent level processes half as many ids as the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    get,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from reelcast.llm.rows import select_representatives, filter_kept_documents, row_key
from reelcast.sources.workspace import ScratchSpace

BLOCK_BYTES = 1024

_WHITE_SPACE = " \t\n\v\f\r"
_SORT_BUCKETS = 2**20
_MAX_LEVELS = 32

# Values that are frequent in a sample get ids separately. The list is capped so every task can hold and search it.
_SAMPLE_FRACTION = 1 / 64
_FREQUENT_SAMPLE_THRESHOLD = 4
_MAX_FREQUENT_VALUES = 4096


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs and line breaks, treating null as an empty string."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, coalesce(text, lit(""))
    )


def find_exact_duplicates(
    docs: DataFrame, *, block_bytes: int = BLOCK_BYTES, carry: Sequence[Column] = ()
) -> DataFrame:
    """Group documents whose texts are identical after :func:`remove_whitespace`.

    Returns one row per input row: ``doc_id``, ``row_key``, the text's ``identity`` (valid only within this run),
    ``keep_id``, ``group_size``, ``kept`` and the named passthrough expressions in ``carry``. The row with the most
    characters in its original text is kept; ties are broken by smallest id, nulls last.

    Null, empty and whitespace-only texts form one group. Duplicate rows are counted individually, and at most
    one is kept. Very long texts only add levels. Other columns are not read, and empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled_blocks = _split_into_blocks(
            docs.sample(_SAMPLE_FRACTION, seed=0), block_bytes, ()
        )
        blocks = scratch.materialize(
            _name(_split_into_blocks(docs, block_bytes, carry), sampled_blocks),
            "block-names",
        )
        levels = [blocks]
        max_position = blocks.agg(F.max("last")).first()[0] or 0
        for _ in range(max_position.bit_length()):
            pairs = _pair_adjacent_ids(levels[-1])
            levels.append(
                scratch.materialize(
                    _name(pairs, pairs.sample(_SAMPLE_FRACTION, seed=0)), "pair-names"
                )
            )
        annotated = select_representatives(
            _resolve_identities(levels), "identity", prefer=[-col("facts.characters")]
        )
    groups = annotated.select(
        "doc_id", "row_key", "identity", "keep_id", "group_size", "kept", "facts.*"
    )
    return groups.drop("characters")


def drop_exact_duplicates(
    docs: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate rows using :func:`find_exact_duplicates`, preserving all input columns regardless of name."""
    return filter_kept_documents(
        find_exact_duplicates(docs, block_bytes=block_bytes), docs
    )


def _split_into_blocks(
    docs: DataFrame, block_bytes: int, carry: Sequence[Column]
) -> DataFrame:
    """Return one row per block, at positions 0 to ``last``. The first block holds document metadata in ``facts``."""
    normalized = docs.select(
        row_key().alias("row_key"),
        remove_whitespace(col("text")).cast("binary").alias("content"),
        struct(coalesce(length("text"), lit(0)).alias("characters"), *carry).alias(
            "facts"
        ),
    )
    last_position = greatest(
        ceil(octet_length("content") / block_bytes) - 1, lit(0)
    ).cast("int")
    exploded = normalized.withColumn("last", last_position).withColumn(
        "position", explode(sequence(lit(0), "last"))
    )
    return exploded.select(
        "row_key",
        "position",
        "last",
        substring("content", col("position") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
        when(col("position") == 0, col("facts")).alias("facts"),
    )


def _pair_adjacent_ids(level_df: DataFrame) -> DataFrame:
    """Build the next level for documents that still have multiple ids. A trailing odd id is paired with null."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_positions = (
        shiftright(column, 1).alias(column) for column in ("position", "last")
    )
    pair = struct(left.alias("left"), right.alias("right"))
    return (
        level_df.filter("last > 0")
        .groupBy("row_key", *parent_positions)
        .agg(pair.alias("value"))
    )


def _with_frequent_value_ids(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Add the ``hash`` of each ``value``, and a negative id in ``name`` if the value is frequent in ``sample_df``.

    Values are looked up by hash in a bounded list of frequent values, then compared to rule out hash collisions.
    """
    counts = (
        sample_df.groupBy("value")
        .count()
        .filter(col("count") >= _FREQUENT_SAMPLE_THRESHOLD)
    )
    frequent = counts.orderBy(desc("count"), "value").limit(_MAX_FREQUENT_VALUES)
    values = frequent.agg(sort_array(collect_list("value")).alias("values"))
    lookup = values.select(
        struct(
            "values", transform("values", lambda value: xxhash64(value)).alias("hashes")
        )
    )

    hashed = df.withColumn("hash", xxhash64("value"))
    indexed = hashed.withColumn(
        "place", array_position(lookup.scalar()["hashes"], col("hash")).cast("int")
    )
    is_frequent = get(lookup.scalar()["values"], col("place") - 1) == col("value")
    return indexed.withColumn("name", when(is_frequent, -col("place"))).drop("place")


def _name(df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id (``name``) that is unique to each distinct value.

    The id is derived from the value's bucket and its rank within it. Values that are frequent in ``sample_df``
    would cause skew, so they get negative ids from their own sort order and their rows are salted across buckets.
    The sample therefore affects which id a value gets, but never which rows share an id.
    """
    is_rare = isnull("name")
    bucket_hash = when(is_rare, col("hash")).otherwise(
        xxhash64("row_key", "position", spark_partition_id())
    )
    bucketed = _with_frequent_value_ids(df, sample_df).withColumns(
        {
            "bucket": pmod(bucket_hash, lit(_SORT_BUCKETS)),
            "value": when(is_rare, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    with_ids = bucketed.withColumn(
        "name", coalesce("name", rank * _SORT_BUCKETS + col("bucket"))
    )
    return with_ids.drop("value", "hash", "bucket")


def _resolve_identities(levels: Sequence[DataFrame]) -> DataFrame:
    """Return each input row with its ``identity``, derived from the first level where it has a single id."""

    def encode_identity(level: int) -> Column:
        return col("name") * _MAX_LEVELS + level

    docs = levels[0].filter("position = 0")
    identity = encode_identity(0)
    resolved_dfs = [
        level_df.filter("last = 0").select(
            "row_key", encode_identity(level).alias("identity")
        )
        for level, level_df in enumerate(levels[1:], start=1)
    ]
    if resolved_dfs:
        docs = docs.join(reduce(DataFrame.union, resolved_dfs), "row_key", "left")
        identity = coalesce("identity", identity)
    return docs.select("row_key.doc_id", "row_key", identity.alias("identity"), "facts")
