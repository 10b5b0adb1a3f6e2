"""Remove substrings that already occur in earlier documents, using run-length indexes.

A corpus is too large to index in one task, so :mod:`reelcast.llm.anchors` first partitions related passages
into shards. Within a shard, passages from earlier documents go into a run-length index, passages from later
ones are queried against it, and every position whose matching statistic reaches the minimum length is marked.

A passage shared by many documents is salted across several shards. Whatever those shards leave unmarked
is repartitioned and compared again in the next pass, so the result is exact regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from reelcast.llm.anchors import (
    PASSAGE_SCHEMA,
    WindowPartitioner,
    slice_passages_with_content,
    slice_passages,
    compute_minimizers,
    compute_window_start_mask,
)
from reelcast.llm.arrays import (
    ranges_to_mask,
    expand_ranges,
    lengths_to_offsets,
    sort_with_order,
    split_ranges,
    is_run_start,
    find_true_runs,
)
from reelcast.llm.run_length_index import RunLengthIndex
from reelcast.llm.texts import PackedTexts, build_binary_array, iter_slices
from reelcast.operators.tasks import ship_package
from reelcast.session import get_shuffle_partitions

_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary, copies long"
_ROW_OVERHEAD_BYTES = 64
_CHUNKS_PER_BUCKET = 6
# A shorter anchor length yields fewer anchors but more chance matches.
_ANCHOR_FRACTION = 0.6
# Passages are queried in parallel, split into streams of at most this many windows.
_WINDOWS_PER_STREAM = 256
_HINT_BITS = 41


@dataclass(frozen=True)
class SubstringDedupSettings:
    """The minimum duplicate length to remove, plus task size limits that do not affect results.

    Documents are processed in chunks of about ``chunk_bytes`` and compared in shards of about ``shard_bytes``.
    ``crowd`` is the skew threshold: roughly the maximum occurrences of a passage routed to one shuffle key.
    """

    min_bytes: int = 50
    chunk_bytes: int = 2 * 2**20
    shard_bytes: int = 2 * 2**20
    crowd: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.min_bytes, self.chunk_bytes, self.shard_bytes) < 1
            or self.crowd < 2
        ):
            raise ValueError("Sizes must be positive and crowd at least 2")


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start``
    and ``length``, in UTF-8 bytes) and the ``kept`` bytes. A span may split a character, so ``kept`` is
    binary. Matches are found in the original input and never cross document boundaries. Substrings repeated
    only within a document are retained.

    Null texts are treated as empty, and texts of any length are searched in full. A null id counts as the
    largest id. Rows with the same id, including duplicate rows, are not deduplicated against each other.
    Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    window_size = settings.min_bytes
    ship_package(spark)
    num_partitions = get_shuffle_partitions(spark)
    documents, num_docs, num_chunks = _partition_into_chunks(
        docs, settings.chunk_bytes, num_partitions
    )
    num_buckets = max(num_chunks // _CHUNKS_PER_BUCKET, num_partitions)

    # Each pass reduces the number of documents that still contain a window by a factor of about ``crowd``.
    num_passes = math.ceil(math.log(max(num_docs, 2), settings.crowd))
    passages, pass_results = documents, []
    for pass_idx in range(num_passes):
        anchor_size = (
            window_size if pass_idx else math.ceil(window_size * _ANCHOR_FRACTION)
        )
        routed = WindowPartitioner(
            window_size,
            anchor_size,
            num_buckets,
            settings.crowd if pass_idx < num_passes - 1 else math.inf,
        ).route(passages)
        shards = routed.repartition(num_partitions, "home", "salt")
        shards = shards.sortWithinPartitions(
            "home", asc_nulls_last("doc_id"), "digest", "start"
        )
        passages = shards.mapInArrow(
            lambda batches: _find_duplicate_spans(batches, settings), PASSAGE_SCHEMA
        ).repartition(num_partitions, "chunk")
        pass_results.append(passages)

    # Every consumer reads the full shuffle output and filters in Python, so Spark can reuse the exchange.
    cogrouped = documents.groupBy("chunk").cogroup(
        reduce(DataFrame.union, pass_results).groupBy("chunk")
    )
    cleaned = cogrouped.applyInArrow(_remove_duplicate_spans, _CLEANED_SCHEMA)
    return cleaned.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _partition_into_chunks(
    docs: DataFrame, chunk_bytes: int, num_partitions: int
) -> tuple[DataFrame, int, int]:
    """Return the documents as passages partitioned by chunk, the distinct document count and the chunk count."""
    df = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("content"),
    )
    df = df.withColumn("digest", xxhash64("doc_id", "content"))
    df = df.withColumn("length", octet_length("content").cast("long"))
    row_bytes = col("length") + _ROW_OVERHEAD_BYTES
    agg_exprs = count("*"), F.sum(row_bytes), F.max(row_bytes * (col("count") - 1))
    num_docs, total_bytes, max_duplicate_bytes = (
        df.groupBy("digest", "length").count().agg(*agg_exprs).first()
    )

    # Identical rows hash to the same chunk. If they would overflow it, collapsing them is worth an extra shuffle.
    if num_docs and max_duplicate_bytes > chunk_bytes:
        df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    else:
        df = df.withColumn("copies", lit(1).cast("long"))
    num_chunks = max(math.ceil((total_bytes or 0) / chunk_bytes), 2 * num_partitions)
    chunk = pmod(xxhash64(lit(1), "doc_id", "content"), lit(num_chunks)).alias("chunk")
    df = df.select(
        chunk,
        "doc_id",
        "digest",
        lit(0).cast("long").alias("start"),
        "length",
        "content",
        "copies",
    )
    return df.repartition(num_partitions, "chunk"), num_docs, num_chunks


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    """Scan sorted passages and yield duplicate spans (without content) and unresolved spans (with content).

    An unmatched span is unresolved if it was salted, since an earlier occurrence may be in another shard.
    """
    window_size, carryover = settings.min_bytes, []

    def select_unresolved(spans: pa.Table) -> list[pa.RecordBatch]:
        return (
            spans.filter(pc.is_valid(spans["salt"]))
            .drop_columns(["home", "salt"])
            .to_batches()
        )

    for batch in batches:
        for row_slice in iter_slices(batch["content"], settings.shard_bytes):
            shard = pa.concat_tables(
                [*carryover, pa.table(batch[row_slice])], promote_options="permissive"
            )
            texts = PackedTexts.of(shard["content"])
            is_window_start = compute_window_start_mask(texts, window_size)
            is_duplicate = _find_duplicate_windows(
                texts, is_window_start, _rank_documents(shard), window_size
            )
            starts, counts = find_true_runs(is_duplicate)
            duplicates = slice_passages(shard, texts, starts, counts + window_size - 1)
            yield from duplicates.drop_columns(["home", "salt"]).to_batches()

            # The last ``home`` bucket may continue in the next shard, so carry over its unmatched spans.
            in_last_bucket = pc.field("home") == shard["home"][-1]
            starts, counts = find_true_runs(is_window_start & ~is_duplicate)
            unmatched = slice_passages_with_content(
                shard, texts, starts, counts + window_size - 1
            )
            yield from select_unresolved(unmatched.filter(~in_last_bucket))
            carryover = [unmatched.filter(in_last_bucket)]
    for unmatched in carryover:
        yield from select_unresolved(unmatched)


def _rank_documents(shard: pa.Table) -> np.ndarray:
    """Return each passage's zero-based dense rank by id in its ``home`` bucket, or -1 if the bucket has only one id."""
    buckets = shard["home"].to_numpy()
    doc_ids = shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    bucket_starts = np.flatnonzero(is_run_start(buckets))
    bucket_sizes = np.diff(bucket_starts, append=len(buckets))
    run_ids = np.cumsum(is_run_start(buckets, doc_ids))
    rank = run_ids - np.repeat(run_ids[bucket_starts], bucket_sizes)
    return np.where(
        np.repeat(rank[bucket_starts + bucket_sizes - 1], bucket_sizes) > 0, rank, -1
    )


def _find_duplicate_windows(
    texts: PackedTexts, is_window_start: np.ndarray, ranks: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a text of lower rank.

    All texts are first queried against those of rank 0. Few of the remaining windows have duplicates, so they
    are grouped by hash and only the lowest-ranked windows in each group are indexed next. The others are
    queried against that index, and retried in the next iteration if they do not match.
    """
    rank = np.repeat(ranks.astype(np.int32), np.diff(texts.offsets))
    is_duplicate = _match_windows(
        texts, is_window_start & (rank == 0), is_window_start & (rank > 0), window_size
    )

    pending = np.flatnonzero(is_window_start & (rank > 0) & ~is_duplicate)
    hashes = compute_minimizers(texts.content, window_size, window_size)[
        pending
    ] >> np.uint64(64 - _HINT_BITS)
    hashes, order = sort_with_order(hashes.astype(np.int64))
    pending = pending[order]
    while len(pending):
        is_group_start = is_run_start(hashes)
        group_ids = np.cumsum(is_group_start) - 1
        is_later = (
            rank[pending]
            > np.minimum.reduceat(rank[pending], np.flatnonzero(is_group_start))[
                group_ids
            ]
        )
        index_mask, query_mask = np.zeros((2, len(rank)), bool)
        index_mask[
            pending[~is_later & (np.bincount(group_ids, is_later) > 0)[group_ids]]
        ] = True
        query_mask[pending[is_later]] = True
        is_duplicate |= _match_windows(texts, index_mask, query_mask, window_size)
        is_unresolved = is_later & ~is_duplicate[pending]
        pending = pending[is_unresolved]
        hashes = hashes[is_unresolved]
    return is_duplicate


def _match_windows(
    texts: PackedTexts, index_mask: np.ndarray, query_mask: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the windows in ``query_mask`` that exactly match a window in ``index_mask``."""

    def encode_runs(
        starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = expand_ranges(starts, counts + window_size)
        symbols = texts.data[positions].astype(np.uint16) + 1
        symbols[np.cumsum(counts + window_size) - 1] = 0
        return symbols, positions

    is_match = np.zeros_like(query_mask)
    if index_mask.any() and query_mask.any():
        index = RunLengthIndex(encode_runs(*find_true_runs(index_mask))[0])
        symbols, positions = encode_runs(
            *split_ranges(*find_true_runs(query_mask), _WINDOWS_PER_STREAM)[1:]
        )
        is_match[
            positions[index.matching_statistics(symbols, window_size) == window_size]
        ] = True
    return is_match


def _remove_duplicate_spans(documents: pa.Table, pass_results: pa.Table) -> pa.Table:
    """Return the distinct documents of a chunk with their duplicate spans removed."""
    digests, first_idx, doc_idx = np.unique(
        documents["digest"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = np.bincount(doc_idx, documents["copies"].to_numpy()).astype(np.int64)
    documents = documents.take(first_idx)
    duplicates = pass_results.filter(pc.is_null(pass_results["content"]))
    texts = PackedTexts.of(documents["content"])
    starts = (
        texts.offsets[np.searchsorted(digests, duplicates["digest"].to_numpy())]
        + duplicates["start"].to_numpy()
    )
    is_removed = ranges_to_mask(
        len(texts.content), starts, duplicates["length"].to_numpy()
    )

    starts, lengths = find_true_runs(is_removed)
    span_offsets = np.searchsorted(starts, texts.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[texts.text_at(starts)], lengths], ["start", "length"]
    )
    is_removed[texts.offsets[1:] - 1] = True
    kept_lengths = texts.lengths - np.diff(lengths_to_offsets(lengths)[span_offsets])
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": texts.lengths,
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": build_binary_array(
                texts.data[~is_removed], lengths_to_offsets(kept_lengths)
            ),
            "copies": copies,
        }
    )
