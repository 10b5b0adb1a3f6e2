"""A run-length encoded Burrows-Wheeler transform (BWT) index with suffix array samples at run boundaries.

The index follows Gagie, Navarro and Prezza (2018). Matching statistics are streamed from right to left
as in Boucher et al. (2021), vectorized across many strings. As in :mod:`reelcast.llm.suffix_array`,
symbol 0 is a string terminator and never matches.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelcast.llm.arrays import lengths_to_offsets, sort_with_order, is_run_start
from reelcast.llm.suffix_array import build_suffix_array


class RunLengthIndex:
    """A run-length BWT index that stores the text plus a few integers per run and two bits per symbol."""

    def __init__(self, text: np.ndarray) -> None:
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        self._text = text
        run_start_mask = is_run_start(bwt)
        self._run_marks = np.packbits(
            np.pad(run_start_mask, (0, -len(text) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._run_marks))
        self._first_row = np.flatnonzero(run_start_mask)
        self._last_row = np.append(self._first_row[1:], len(text)) - 1
        self._symbol = bwt[self._first_row]
        self._first_sample, self._last_sample = (
            suffix_array[self._first_row],
            suffix_array[self._last_row],
        )

        # Sorting the runs by symbol aligns them with their target rows under the LF mapping.
        symbols, self._by_symbol = sort_with_order(self._symbol.astype(np.int64))
        self._search_keys = symbols * self.runs + self._by_symbol
        target_rows = lengths_to_offsets(
            (self._last_row - self._first_row + 1)[self._by_symbol]
        )[:-1]
        self._shift = np.empty(self.runs, np.int64)
        self._shift[self._by_symbol] = target_rows - self._first_row[self._by_symbol]

    @property
    def runs(self) -> int:
        """The number of BWT runs, which grows with the distinct content of the text rather than its length."""
        return len(self._symbol)

    def matching_statistics(self, query: np.ndarray, limit: int) -> np.ndarray:
        """Return the longest match length in the text starting at each ``query`` position, capped at ``limit``."""
        ends = np.flatnonzero(query == 0)
        query_lengths = np.diff(ends, prepend=-1) - 1
        longest_first = np.argsort(-query_lengths)
        cursor = ends[longest_first]
        active_counts = np.searchsorted(
            -query_lengths[longest_first], -np.arange(query_lengths.max(initial=0))
        )
        query_windows, text_windows = (
            sliding_window_view(np.pad(seq, (0, limit)), limit)
            for seq in (query, self._text)
        )

        match_lengths = np.zeros(len(query), np.int32)
        row = np.zeros_like(cursor)
        length = np.zeros_like(cursor)
        for num_active in active_counts.tolist():
            cursor = cursor[:num_active] - 1
            row = row[:num_active]
            length = length[:num_active]
            symbol = query[cursor]
            run = self._run_of(row)
            mismatches = np.flatnonzero(self._symbol[run] != symbol)
            if len(mismatches):
                suffixes = query_windows[cursor[mismatches] + 1]
                run[mismatches], row[mismatches], length[mismatches] = self._nearest(
                    symbol[mismatches], run[mismatches], suffixes, text_windows
                )
            row += self._shift[run]
            match_lengths[cursor] = length = np.minimum(length + 1, limit)
        return match_lengths

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        word_index = row >> 6
        shift_bits = (~row & 63).view(np.uint64)
        return (
            self._runs_before[word_index]
            + np.bitwise_count(self._run_marks[word_index] << shift_bits)
            - 1
        )

    def _nearest(
        self,
        symbol: np.ndarray,
        run: np.ndarray,
        suffixes: np.ndarray,
        text_windows: np.ndarray,
    ) -> np.ndarray:
        """Select the previous or next run of ``symbol``, whichever has the longer common prefix with ``suffixes``.

        Returns the new runs, rows and match lengths. The length is -1 if the symbol does not occur in the text.
        """
        insert_index = np.searchsorted(
            self._search_keys, symbol.astype(np.int64) * self.runs + run
        )
        stop_mask = suffixes == 0
        stop_mask[:, -1] = True
        candidates = []
        for step, rows, samples in (
            (-1, self._last_row, self._last_sample),
            (0, self._first_row, self._first_sample),
        ):
            neighbour = self._by_symbol[(insert_index + step) % self.runs]
            lcp = ((text_windows[samples[neighbour]] != suffixes) | stop_mask).argmax(
                axis=1
            )
            candidates.append(
                np.stack(
                    [
                        neighbour,
                        rows[neighbour],
                        np.where(self._symbol[neighbour] == symbol, lcp, -1),
                    ]
                )
            )
        predecessor, successor = candidates
        return np.where(predecessor[2] >= successor[2], predecessor, successor)
