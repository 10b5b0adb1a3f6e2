"""SimHash near-duplicate detection, with candidate pairs generated on a grid of per-segment bit counts.

Counting the set bits in each segment of a fingerprint gives a point on an integer grid. Flipping a bit
moves the point by one step, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Each point is replicated to the cells within half the maximum distance,
so any two points within that maximum share a cell, where their exact Hamming distance is checked.

Fingerprints are deduplicated first, so any number of identical documents counts as a single point.
Hot cells with many distinct fingerprints are split into subcells of bounded size without losing any edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from reelcast.llm.components import connected_components, find_local_roots
from reelcast.llm.rows import select_representatives, filter_kept_documents, row_key
from reelcast.llm.texts import map_texts
from reelcast.operators.joins import lookup, size_aware_join
from reelcast.operators.tasks import ship_package
from reelcast.sources.workspace import ScratchSpace, materialize

_BITS = 64
_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate matching and grid partitioning.

    ``segments`` only affects performance. With 32 segments at distance 2, two unrelated fingerprints share a
    cell with probability below 1e-10, and each is replicated to about 49 cells. Replication grows steeply with
    the distance, so use fewer segments for distances above 2. ``crowd`` is the skew threshold and also only
    affects performance: if more fingerprints than that share a point, the cells they are assigned to are split.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32
    crowd: int = 256

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be 2, 4, 8, 16 or 32")
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive and max_distance must not be negative"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``row_key``, the 64-bit ``fingerprint``, ``component_id``
    (the group's smallest id), ``group_size`` and ``kept``, which is true for one row with that id.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Duplicate rows are counted separately, and
    at most one is kept. Texts are hashed in full. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(text or b"", settings.shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    fingerprint_col = map_texts(
        spark, col("text").cast("binary"), fingerprint_batch, LongType()
    )
    with ScratchSpace(spark) as scratch:
        members = docs.select(
            "doc_id", row_key().alias("row_key"), fingerprint_col.alias("fingerprint")
        )
        members = scratch.materialize(members, "fingerprints")
        roots = connected_components(
            link_fingerprints(members, settings)
        ).withColumnRenamed("node", "fingerprint")
        members = lookup(members, roots, ["fingerprint"], spread_by=["row_key"])
        labeled = select_representatives(
            members.withColumn("root", coalesce("root", "fingerprint")), "root"
        )
    component_id = col("keep_id").alias("component_id")
    return labeled.select(
        "doc_id", "row_key", "fingerprint", component_id, "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, preserving all input columns regardless of name."""
    return filter_kept_documents(find_near_duplicates(docs, settings), docs)


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as the full near-duplicate graph.

    Each task emits a spanning forest of the matching pairs it finds rather than every pair.
    """
    ship_package(fingerprints.sparkSession)
    by_cell = (
        assign_grid_cells(fingerprints, settings)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )
    return by_cell.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, settings.max_distance),
        "left long, right long",
    )


def assign_grid_cells(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to every ``cell`` (or subcell of a hot cell) that may hold a match."""
    segment_bits = _BITS // settings.segments
    strides = [(segment_bits + 1) ** segment for segment in range(settings.segments)]

    def expand_neighborhood(df: DataFrame) -> DataFrame:
        for step in range(math.ceil(settings.max_distance / 2)):
            df = _with_adjacent_cells(df, segment_bits, strides)
            df = df.distinct() if step else df
        return df

    base_cell = _grid_cell(col("fingerprint"), segment_bits, strides)
    points = fingerprints.select("fingerprint").distinct().withColumn("cell", base_cell)
    hot_points = (
        points.groupBy("cell")
        .count()
        .filter(col("count") > settings.crowd)
        .select("cell")
    )
    hot_cells = materialize(
        expand_neighborhood(hot_points).distinct().withColumn("is_crowded", lit(True)),
        "crowded-cells",
    )
    assignments = size_aware_join(
        expand_neighborhood(points), hot_cells, ["cell"], spread_by=["fingerprint"]
    )
    cell_keys = when(col("is_crowded"), _subcell_keys(settings.max_distance)).otherwise(
        array("cell")
    )
    return assignments.select("fingerprint", explode(cell_keys).alias("cell"))


def _subcell_keys(max_distance: int) -> Column:
    """Build the subcell keys for a fingerprint in a hot cell, one for each way to mask ``max_distance`` bytes.

    Near duplicates differ in at most that many bytes, so they share a subcell. Fingerprints in a subcell agree
    on all unmasked bytes, which at distance 2 caps its size at 65,536, or 2,304 on a grid of 32 segments.
    """
    byte_combinations = combinations(range(8), min(max_distance, 8))
    masks = (
        bytes(0 if i in masked_bytes else 255 for i in range(8))
        for masked_bytes in byte_combinations
    )
    masked_values = (
        col("fingerprint").bitwiseAND(int.from_bytes(mask, "little", signed=True))
        for mask in masks
    )
    return array(
        *(
            xxhash64("cell", lit(mask_idx), value)
            for mask_idx, value in enumerate(masked_values)
        )
    )


def _grid_cell(fingerprint: Column, segment_bits: int, strides: list[int]) -> Column:
    """Encode the per-segment bit counts as the digits of a single cell id."""
    counts = (
        bit_count(shiftright(fingerprint, shift).bitwiseAND(2**segment_bits - 1))
        for shift in range(0, _BITS, segment_bits)
    )
    return sum(count.cast("long") * stride for count, stride in zip(counts, strides))


def _with_adjacent_cells(
    df: DataFrame, segment_bits: int, strides: list[int]
) -> DataFrame:
    """Explode each row into its current cell and every adjacent cell within the grid bounds."""
    moves = array(
        *(
            lit(move).cast("long")
            for move in [0, *strides, *(-stride for stride in strides)]
        )
    )
    new_count = expr(
        f"cell div greatest(abs(move), 1) % {segment_bits + 1} + sign(move)"
    )
    exploded = df.withColumn("move", explode(moves)).filter(
        new_count.between(0, segment_bits)
    )
    return exploded.withColumn("cell", col("cell") + col("move")).drop("move")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs in each cell and yield edges connecting the matches. Input must be sorted by cell."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_cell = cells == cells[-1:]
        cells = np.concatenate([cells[in_last_cell], batch["cell"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[in_last_cell], batch["fingerprint"].to_numpy()]
        )
        rows = np.arange(in_last_cell.sum(), len(cells))
        lag = 0
        matches = [np.empty((2, 0), np.int64)]
        while len(rows):
            lag += 1
            rows = rows[(rows >= lag) & (cells[rows] == cells[rows - lag])]
            pairs = np.stack([fingerprints[rows], fingerprints[rows - lag]])
            matches.append(
                pairs[
                    :,
                    np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                    <= max_distance,
                ]
            )
        nodes, roots = find_local_roots(*np.concatenate(matches, axis=1))
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["left", "right"]
        )
