"""Suffix arrays over one shard of integer symbols, where 0 is a string terminator that never matches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelcast.llm.arrays import sort_with_order, is_run_start


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. ``symbols`` must end in 0.

    Suffixes that are equal up to a terminator keep their input order. Each round of prefix doubling sorts
    only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = max((63 - size.bit_length()) // symbol_bits, 1)
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    is_unterminated = np.ones(size, bool)
    for offset in range(prefix_length):
        next_symbols = padded[offset : offset + size]
        is_unterminated &= next_symbols != 0
        keys <<= symbol_bits
        keys |= next_symbols * is_unterminated

    keys, suffix_array = sort_with_order(keys)
    is_group_start = is_run_start(keys) | ~is_unterminated[suffix_array]
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    while True:
        group = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        rank[suffix_array[tied]] = group
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        if not len(tied):
            return suffix_array
        positions = suffix_array[tied]
        keys, order = sort_with_order(
            group[still_tied] * size + rank[positions + prefix_length]
        )
        suffix_array[tied] = positions[order]
        is_group_start = is_run_start(keys)
        prefix_length = 2 * prefix_length


def find_match_intervals(
    symbols: np.ndarray, suffix_array: np.ndarray, query: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Run a vectorized binary search for the suffixes of ``query`` at ``starts``, one symbol at a time.

    Yields ``(length, starts, low, high)`` by ascending length: the first ``length`` symbols of these
    suffixes occur at ``suffix_array[low:high]``, and at least one of those matches cannot be extended.
    The last entry for a suffix is therefore its longest match.
    """

    def find_lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = symbols[suffix_array[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low

    length, low, high = (
        0,
        np.zeros_like(starts),
        np.full_like(starts, len(suffix_array)),
    )
    while len(starts):
        targets = query[starts + length]
        next_low = find_lower_bound(targets, low, high, length)
        next_high = find_lower_bound(targets + (targets > 0), next_low, high, length)
        is_narrowed = next_high - next_low < high - low
        yield length, starts[is_narrowed], low[is_narrowed], high[is_narrowed]
        can_extend = next_low < next_high
        length, starts, low, high = (
            length + 1,
            starts[can_extend],
            next_low[can_extend],
            next_high[can_extend],
        )
