"""Pack Arrow text batches into flat byte arrays so that tasks avoid Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from reelcast.llm.arrays import lengths_to_offsets, is_run_start, find_true_runs
from reelcast.operators.tasks import ship_package

SLICE_BYTES = 2 * 2**20


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts. Only its last text can push a slice over ``max_bytes``."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(is_run_start(starts // max_bytes)).tolist()
    return map(slice, boundaries, [*boundaries[1:], len(texts)])


def map_texts(
    spark: SparkSession,
    text_col: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``text_col`` in an Arrow UDF. It must return one value per text.

    A task's memory usage scales with ``max_bytes`` or the longest text, not with the partition size.
    """
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts, max_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(text_col)


def build_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` holds ``values[offsets[i] : offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_byte_lookup(members: bytes) -> bytes:
    """Build a byte membership lookup table for :meth:`PackedTexts.is_in`."""
    return bytes(byte in members for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Words tokenized from packed texts. The words of text ``i`` are at ``offsets[i] : offsets[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class PackedTexts:
    """Texts concatenated into one buffer, each followed by a newline separator. Nulls are treated as empty."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> PackedTexts:
        """Pack a column of strings or binary values."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        return cls(
            b"\n".join([*binary.to_pylist(), b""]),
            lengths_to_offsets(pc.binary_length(binary).to_numpy() + 1),
        )

    @property
    def data(self) -> np.ndarray:
        """The content as a ``uint8`` array."""
        return np.frombuffer(self.content, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text, excluding the separator."""
        return np.diff(self.offsets) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def is_in(self, lookup_table: bytes) -> np.ndarray:
        """Return a per-byte membership mask, given a table from :func:`build_byte_lookup`."""
        return np.frombuffer(self.content.translate(lookup_table), bool)

    def words(self, word_mask: np.ndarray) -> Words:
        """Extract each maximal run of bytes in ``word_mask`` as a word. The mask must be false for newlines."""
        starts, lengths = find_true_runs(word_mask)
        values = build_binary_array(self.data[word_mask], lengths_to_offsets(lengths))
        return Words(values, starts, lengths, np.searchsorted(starts, self.offsets))
