"""Co-locate corpus passages that may share a byte window.

A window's anchor is its minimizer, the smallest hash among its fixed-length substrings, so identical
windows have identical anchors. The first pass shuffles only anchors. Each repeated anchor is assigned
a partition key (``home``) identifying the segment where it first occurs, and only the text around
those anchors is shuffled by that key. Adjacent anchors usually share a partition key, so a duplicated
passage stays contiguous.

Hashes are used only for partitioning. Collisions shuffle extra text but do not affect results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelcast.llm.arrays import (
    ranges_to_mask,
    expand_ranges,
    lengths_to_offsets,
    sort_with_order,
    split_ranges,
    is_run_start,
)
from reelcast.llm.texts import PackedTexts, build_binary_array

# A passage is ``length`` bytes at offset ``start`` of the document identified by ``digest`` within its ``chunk``.
PASSAGE_SCHEMA = (
    "chunk long, doc_id long, digest long, start long, length long, content binary"
)

_PASSAGE_COLUMNS = [field.split()[0] for field in PASSAGE_SCHEMA.split(",")]
_SEGMENT_BYTES = 2048
_SEGMENT_BITS = 16
_KEY_BITS = 32
_CACHED_BYTES = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_window_start_mask(texts: PackedTexts, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions where a complete window starts."""
    return ranges_to_mask(
        len(texts.content),
        texts.offsets[:-1],
        np.maximum(texts.lengths - window_size + 1, 0),
    )


def compute_minimizers(
    content: bytes, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the minimum hash over all ``anchor_size``-byte substrings of the window at each position."""
    padded = content + bytes(window_size + 8)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    minimizers = np.empty(len(content), np.uint64)
    for start in range(0, len(content), _CACHED_BYTES):
        block = minimizers[start : start + _CACHED_BYTES]
        mixed = _mix_hash(
            uint64_view[start : start + len(block) + window_size]
            & np.uint64(256 ** min(anchor_size, 8) - 1)
        )
        hashes = np.zeros(len(block) + window_size - anchor_size, np.uint64)
        for offset in [*range(0, anchor_size - 8, 8), max(anchor_size - 8, 0)]:
            hashes += mixed[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        span = 1
        while len(hashes) > len(block):
            step = min(span, len(hashes) - len(block))
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        block[:] = hashes
    return minimizers


def slice_passages(
    passages: pa.Table, texts: PackedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Slice ``passages`` at the given byte ranges of their packed ``texts``, leaving ``content`` null."""
    row_indices = texts.text_at(starts)
    slices = passages.drop_columns("content").take(row_indices)
    overrides = {
        "start": slices["start"].to_numpy() + starts - texts.offsets[row_indices],
        "length": lengths,
    }
    overrides["content"] = pa.nulls(len(slices), pa.binary())
    return pa.table(
        {
            name: overrides[name] if name in overrides else slices[name]
            for name in passages.column_names
        }
    )


def slice_passages_with_content(
    passages: pa.Table, texts: PackedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Slice ``passages`` as in :func:`slice_passages` and populate ``content``."""
    content = build_binary_array(
        texts.data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    slices = slice_passages(passages, texts, starts, lengths)
    return slices.set_column(slices.column_names.index("content"), "content", content)


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns partition keys to windows. Anchors with more than ``crowd`` occurrences are salted to reduce skew."""

    window: int
    anchor: int
    buckets: int
    crowd: float

    def route(self, passages: DataFrame) -> DataFrame:
        """Return passage slices with repeated anchors, adding a ``home`` partition key and a ``salt`` for hot keys.

        Each window belongs to at most one slice, and slices containing identical windows share a partition key.
        """
        anchors = passages.groupBy("chunk").applyInArrow(
            lambda table: self._list_anchors(table),
            "chunk long, bucket long, key binary, stretch binary, count binary",
        )
        assignments = anchors.groupBy("bucket").applyInArrow(
            lambda table: self._assign_homes(table),
            "chunk long, bucket long, key binary, home binary, salt_bits binary",
        )
        cogrouped = passages.groupBy("chunk").cogroup(assignments.groupBy("chunk"))
        return cogrouped.applyInArrow(
            lambda left, right: self._send_home(left, right),
            f"{PASSAGE_SCHEMA}, home long, salt long",
        )

    def _anchors(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and bucket-prefixed key of each run of windows sharing an anchor."""
        hashes = compute_minimizers(texts.content, self.window, self.anchor)
        is_window_start = compute_window_start_mask(texts, self.window)
        starts = np.flatnonzero(is_run_start(hashes, is_window_start))
        lengths = np.diff(starts, append=len(hashes))[is_window_start[starts]]
        starts = starts[is_window_start[starts]]
        return (
            starts,
            lengths,
            (_mix_hash(hashes[starts]) % np.uint64(self.buckets << _KEY_BITS)).astype(
                np.int64
            ),
        )

    def _list_anchors(self, passages: pa.Table) -> pa.Table:
        """Return a chunk's distinct anchors, packed into one row per bucket."""
        starts, lengths, keys = self._anchors(
            PackedTexts.of(_deduplicate_and_sort(passages)["content"])
        )
        keys, order = sort_with_order(keys)
        group_starts = np.flatnonzero(is_run_start(keys))
        # One occurrence can anchor at most window - anchor + 1 windows, so longer runs imply multiple occurrences.
        counts = np.add.reduceat(
            -(-lengths[order] // (self.window - self.anchor + 1)), group_starts
        )
        buckets, offsets = np.unique(keys[group_starts] >> _KEY_BITS, return_index=True)
        offsets = np.append(offsets, len(group_starts))
        return pa.table(
            {
                "chunk": pa.repeat(passages["chunk"][0], len(buckets)),
                "bucket": buckets,
                "key": build_binary_array(
                    keys[group_starts].astype(np.uint32), offsets
                ),
                "stretch": build_binary_array(
                    (starts[order[group_starts]] // _SEGMENT_BYTES).astype(np.uint16),
                    offsets,
                ),
                "count": build_binary_array(counts.astype(np.uint32), offsets),
            }
        )

    def _assign_homes(self, anchors: pa.Table) -> pa.Table:
        """Assign partition keys and salt bits to a bucket's repeated anchors, packed into one row per chunk."""
        keys, row_indices = _unpack_integers(anchors["key"], np.uint32)
        segment_ids = (
            anchors["chunk"].to_numpy()[row_indices] << _SEGMENT_BITS
            | _unpack_integers(anchors["stretch"], np.uint16)[0]
        )
        sorted_keys, order = sort_with_order(keys)
        is_group_start = is_run_start(sorted_keys)
        totals = np.add.reduceat(
            _unpack_integers(anchors["count"], np.uint32)[0][order],
            np.flatnonzero(is_group_start),
        )
        partition_keys = np.minimum.reduceat(
            segment_ids[order], np.flatnonzero(is_group_start)
        )
        anchor_ids = np.empty_like(order)
        anchor_ids[order] = np.cumsum(is_group_start) - 1

        is_repeated = totals[anchor_ids] > 1
        anchor_ids = anchor_ids[is_repeated]
        offsets = np.searchsorted(row_indices[is_repeated], np.arange(len(anchors) + 1))
        salt_bits = np.ceil(np.log2(np.maximum(totals[anchor_ids] / self.crowd, 1)))
        return pa.table(
            {
                "chunk": anchors["chunk"],
                "bucket": anchors["bucket"],
                "key": build_binary_array(keys[is_repeated].astype(np.uint32), offsets),
                "home": build_binary_array(partition_keys[anchor_ids], offsets),
                "salt_bits": build_binary_array(salt_bits.astype(np.uint8), offsets),
            }
        ).filter(np.diff(offsets) > 0)

    def _send_home(self, passages: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract a chunk's windows with repeated anchors, merging adjacent ones with equal partition key and salt bits."""
        passages = _deduplicate_and_sort(passages)
        assignments = assignments.sort_by("bucket")
        texts = PackedTexts.of(passages["content"])
        starts, lengths, keys = self._anchors(texts)
        repeated_keys, row_indices = _unpack_integers(assignments["key"], np.uint32)
        repeated_keys |= assignments["bucket"].to_numpy()[row_indices] << _KEY_BITS
        key_indices = np.searchsorted(repeated_keys, keys)
        is_repeated = np.append(repeated_keys, -1)[key_indices] == keys
        starts = starts[is_repeated]
        lengths = lengths[is_repeated]
        key_indices = key_indices[is_repeated]
        partition_keys = _unpack_integers(assignments["home"], np.int64)[0][key_indices]
        salt_bits = _unpack_integers(assignments["salt_bits"], np.uint8)[0][key_indices]

        gaps = starts - lengths_to_offsets(lengths)[:-1]
        group_starts = np.flatnonzero(is_run_start(gaps, partition_keys, salt_bits))
        group_ids, starts, lengths = split_ranges(
            starts[group_starts], np.add.reduceat(lengths, group_starts), _SEGMENT_BYTES
        )
        partition_keys = partition_keys[group_starts[group_ids]]
        salt_bits = salt_bits[group_starts[group_ids]]
        slices = slice_passages_with_content(
            passages, texts, starts, lengths + self.window - 1
        )
        slice_hashes = _mix_hash(
            (slices["digest"].to_numpy() ^ slices["start"].to_numpy()).view(np.uint64)
        ).view(np.int64)
        salt = pa.array(slice_hashes % 2**salt_bits, mask=salt_bits == 0)
        return slices.append_column("home", pa.array(partition_keys)).append_column(
            "salt", salt
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> np.uint64(32)


def _deduplicate_and_sort(passages: pa.Table) -> pa.Table:
    """Return distinct passages with non-null content, in an order that is deterministic across task retries."""
    passages = passages.select(_PASSAGE_COLUMNS).filter(
        pc.is_valid(passages["content"])
    )
    passages = passages.sort_by(
        [(name, "ascending") for name in ("digest", "start", "length")]
    )
    return passages.filter(
        is_run_start(
            *(passages[name].to_numpy() for name in ("digest", "start", "length"))
        )
    )


def _unpack_integers(
    column: pa.ChunkedArray, dtype: type[np.integer]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integers packed in a binary column and the source row index of each."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    counts = pc.binary_length(column).to_numpy() // values.itemsize
    return values.astype(np.int64), np.repeat(np.arange(len(column)), counts)
