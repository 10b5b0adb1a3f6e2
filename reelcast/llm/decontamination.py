"""Find and remove training documents that overlap with benchmark items.

Each task builds word-level suffix arrays over its documents, one shard at a time, and binary-searches
them for the suffixes of all benchmark items. This gives the longest exact match with each item at
every corpus position. The benchmark is broadcast in blocks to avoid shuffling the corpus.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from reelcast.llm.arrays import expand_ranges
from reelcast.llm.rows import row_key
from reelcast.llm.suffix_array import find_match_intervals, build_suffix_array
from reelcast.llm.texts import PackedTexts, Words, build_byte_lookup, map_texts
from reelcast.sources.workspace import materialize

# After lowercasing, words consist of ASCII letters, digits and any non-ASCII characters.
_WORD_BYTES = build_byte_lookup(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)


@dataclass(frozen=True)
class OverlapSettings:
    """Minimum match length, plus size limits that bound memory usage without affecting results."""

    min_words: int = 10
    shard_bytes: int = 4 * 2**20
    benchmark_block_bytes: int = 8 * 2**20


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Add ``n_words``, ``matches`` and ``n_hit`` (the number of words covered by any match) to each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match is a maximal word sequence that also occurs
    in an item and has at least ``min_words`` words, or covers a shorter item entirely. It is reported as ``start``
    (0-based word offset), ``length`` and ``item_id``. ASCII punctuation, whitespace and case are ignored.

    Null and empty texts in either input have no words and never match. Benchmark items are deduplicated, and
    items with a null id are reported with a null ``item_id``. Each document row is evaluated in full and
    independently, so null ids and duplicate rows need no special handling. Existing columns with the same
    names as the output columns are overwritten. Either input may be empty.
    """
    spark = docs.sparkSession
    items = materialize(benchmark.select("item_id", "text").distinct(), "benchmark")
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / settings.benchmark_block_bytes)
    match_schema = StructType.fromDDL("start long, length long").add(
        "item_id", items.schema["item_id"].dataType
    )
    result_schema = (
        StructType().add("n_words", LongType()).add("matches", ArrayType(match_schema))
    )

    def broadcast_block(block_id: int) -> Broadcast[_BenchmarkBlock]:
        block_items = items.filter(
            isnotnull("text")
            & (pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
        )
        return spark.sparkContext.broadcast(
            _BenchmarkBlock.of(block_items.toArrow(), settings.min_words)
        )

    def search(block_bc: Broadcast[_BenchmarkBlock]) -> Column:
        return map_texts(
            spark,
            col("text"),
            lambda texts: block_bc.value.search(texts),
            result_schema,
            settings.shard_bytes,
        )

    # Materialize the few matches of every block except the first, so only one block is in memory at a time.
    match_dfs = []
    for block_bc in map(broadcast_block, range(1, num_blocks)):
        block_matches = docs.select(
            row_key().alias("row_key"),
            explode(search(block_bc)["matches"]).alias("match"),
        )
        match_dfs.append(materialize(block_matches, "benchmark-matches"))
        block_bc.destroy()

    df = docs.drop("n_words", "matches", "n_hit")
    df = df.select(
        row_key().alias("row_key"),
        struct("*").alias("document"),
        search(broadcast_block(0)).alias("outcome"),
    )
    matches = col("outcome.matches")
    if match_dfs:
        other_matches = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("row_key")
            .agg(collect_set("match").alias("others"))
        )
        df = df.join(materialize(other_matches, "benchmark-matches"), "row_key", "left")
        matches = concat(matches, coalesce("others", array()))
    df = df.select(
        "document.*", "outcome.n_words", sort_array(matches).alias("matches")
    )
    return df.withColumn("n_hit", _count_covered_words(col("matches")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop rows matched by :func:`compute_benchmark_overlap`, preserving all input columns regardless of name."""
    packed = docs.select("doc_id", "text", struct("*").alias("original"))
    return (
        compute_benchmark_overlap(packed, benchmark, settings)
        .filter("n_hit = 0")
        .select("original.*")
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(word_count: Column, end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), end.cast("long").alias("end")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return make_state(
            acc["words"] + end - greatest(acc["end"], match["start"]), end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_match)["words"]


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    packed = PackedTexts.of(pc.ascii_lower(texts))
    return packed.words(packed.is_in(_WORD_BYTES))


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as 1-based token ids. Id 0 marks out-of-vocabulary words and terminates each text."""
    return np.insert(
        pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1,
        words.offsets[1:],
        0,
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenized benchmark items. ``item`` and ``shortest_match`` are aligned with ``symbols``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    item: np.ndarray
    shortest_match: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, min_words: int) -> _BenchmarkBlock:
        words = _tokenize(items["text"])
        vocabulary = words.values.unique()
        word_counts = np.diff(words.offsets)
        item_idx = np.repeat(np.arange(len(items)), word_counts + 1)
        ids = items["item_id"].combine_chunks()
        return cls(
            ids,
            vocabulary,
            _encode_words(words, vocabulary),
            item_idx,
            np.minimum(word_counts, min_words)[item_idx],
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count and matches for each text in a shard."""
        words = _tokenize(texts)
        positions, lengths, item_idx = self._maximal_matches(
            _encode_words(words, self.vocabulary)
        )
        text_starts = words.offsets + np.arange(len(words.offsets))
        match_offsets = np.searchsorted(positions, text_starts)
        starts = positions - np.repeat(text_starts[:-1], np.diff(match_offsets))
        matches = pa.StructArray.from_arrays(
            [starts, lengths, self.item_ids.take(item_idx)],
            ["start", "length", "item_id"],
        )
        matches_per_text = pa.ListArray.from_arrays(
            match_offsets.astype(np.int32), matches
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), matches_per_text], ["n_words", "matches"]
        )

    def _maximal_matches(self, shard: np.ndarray) -> np.ndarray:
        """Return a (3, n) array of match positions, lengths and item indices, sorted by position."""
        suffix_array = build_suffix_array(shard)
        intervals = defaultdict(dict)
        for length, starts, low, high in find_match_intervals(
            shard, suffix_array, self.symbols, np.flatnonzero(self.symbols)
        ):
            valid_intervals = np.stack([self.item[starts], low, high])[
                :, self.shortest_match[starts] <= length
            ]
            for item_idx, start, end in np.unique(valid_intervals, axis=1).T.tolist():
                intervals[item_idx][start, end] = length

        item_matches = [np.empty((3, 0), np.int64)]
        max_lengths = np.zeros(len(shard), np.int64)
        for item_idx, lengths in intervals.items():
            # Intervals are either nested or disjoint, and an inner interval represents a longer match.
            outer_ranges, max_end = [], 0
            for start, end in sorted(
                lengths, key=lambda interval: (interval[0], -interval[1])
            ):
                max_lengths[start:end] = lengths[start, end]
                if start >= max_end:
                    outer_ranges.append((start, end - start))
                    max_end = end
            ranks = expand_ranges(*np.array(outer_ranges).T)
            ranks = ranks[np.argsort(suffix_array[ranks])]
            ranks = ranks[
                np.diff(suffix_array[ranks] + max_lengths[ranks], prepend=0) > 0
            ]
            item_matches.append(
                np.stack(
                    [
                        suffix_array[ranks],
                        max_lengths[ranks],
                        np.full_like(ranks, item_idx),
                    ]
                )
            )
        matches = np.concatenate(item_matches, axis=1)
        return matches[:, np.argsort(matches[0])]
