"""NumPy utilities for ranges and runs."""

from __future__ import annotations

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``. Return each chunk's range index, start and length."""
    chunk_counts = -(-lengths // max_length)
    range_idx = np.repeat(np.arange(len(starts)), chunk_counts)
    chunk_offsets = expand_ranges(np.zeros_like(starts), chunk_counts) * max_length
    return (
        range_idx,
        starts[range_idx] + chunk_offsets,
        np.minimum(lengths[range_idx] - chunk_offsets, max_length),
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the maximal runs of True."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2] - boundaries[::2]


def ranges_to_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any of the ranges, which may overlap."""
    boundaries = np.concatenate([starts, starts + lengths])
    order = np.argsort(boundaries, kind="stable")
    is_covered = np.cumsum(np.where(order < len(starts), 1, -1)) > 0
    return np.repeat(
        np.concatenate([[False], is_covered]),
        np.diff(boundaries[order], prepend=0, append=size),
    )


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys in ascending order and return them with their stable argsort indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Packing the index into each key's low bits and sorting directly is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)
