"""Utilities for running Python tasks on executors and submitting concurrent Spark jobs."""

from __future__ import annotations

import gc
import io
import math
import socket
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from functools import cache, partial, reduce
from operator import add
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import SparkSession

from reelcast.sources import files
from reelcast.sources.workspace import ScratchSpace

Result = TypeVar("Result")

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()

# Maximum number of partitions whose partial results are summed by a single task.
_FAN_IN = 32

# Disable Nagle's algorithm and delayed ACKs. TCP_QUICKACK is only available on Linux.
_LOW_LATENCY_TCP_OPTIONS = [
    getattr(socket, name)
    for name in ("TCP_NODELAY", "TCP_QUICKACK")
    if hasattr(socket, name)
]

# Freeing a block this large raises glibc's mmap threshold, so smaller blocks reuse memory instead of mapping new pages.
_REUSED_BYTES = 31 * 2**20


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    This is a no-op if the package was imported from an archive, as with ``spark-submit --py-files``.
    """
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{ScratchSpace(spark).new_folder('package')}/{_PACKAGE_DIR.name}-tasks.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def tree_sum(partials: RDD[Result]) -> Result:
    """Sum all elements with a tree reduction deep enough to keep each task's fan-in small."""
    num_partitions = partials.getNumPartitions()
    if num_partitions > _FAN_IN:
        return partials.treeReduce(add, math.ceil(math.log(num_partitions, _FAN_IN)))
    # An importable function is cheaper to serialize and send to tasks than treeReduce's closures.
    return reduce(add, partials.mapPartitionsWithIndex(_sum_partition).collect())


def _sum_partition(_: int, values: Iterable[Result]) -> Iterator[Result]:
    values = iter(values)
    for first in values:
        yield reduce(add, values, first)


def tree_sum_by_key(
    partials: RDD[tuple[int, Result]], num_keys: int, fan_in: int = _FAN_IN
) -> RDD[tuple[int, Result]]:
    """Sum values by key with a tree reduction. Keys are integers in ``range(num_keys)``."""
    num_partitions = partials.getNumPartitions()

    def add_partition_to_key(
        index: int, pairs: Iterator[tuple[int, Result]]
    ) -> Iterator[tuple[tuple[int, int], Result]]:
        return (((key, index), value) for key, value in pairs)

    sums = partials.mapPartitionsWithIndex(add_partition_to_key)
    num_groups = num_partitions
    while True:
        num_groups = math.ceil(num_groups / fan_in)
        rekeyed = sums.map(lambda pair: ((pair[0][0], pair[0][1] // fan_in), pair[1]))
        sums = rekeyed.reduceByKey(
            add,
            min(num_partitions, num_groups * num_keys),
            lambda key: key[1] * num_keys + key[0],
        )
        if num_groups == 1:
            return sums.map(lambda pair: (pair[0][0], pair[1]))


def gather_by_key(
    partials: RDD[tuple[int, Result]],
    num_keys: int,
    max_partitions: int,
    fan_in: int = _FAN_IN,
) -> RDD[tuple[int, Result]]:
    """Partition by key, summing values first if the input has more than ``fan_in`` partitions.

    Results with the same ``num_keys`` and ``max_partitions`` are co-partitioned, so their union keeps each key
    in one partition.
    """
    if partials.getNumPartitions() > fan_in:
        partials = tree_sum_by_key(partials, num_keys, fan_in)
    return partials.partitionBy(min(num_keys, max_partitions), int)


def local_sum_by_key(
    pairs: Iterable[tuple[Hashable, Result]],
) -> dict[Hashable, Result]:
    """Sum values by key within a single task."""
    sums = {}
    for key, value in pairs:
        sums[key] = sums[key] + value if key in sums else value
    return sums


def map_partitions_low_latency(
    rows: RDD, func: Callable[[Iterable], Iterable[Result]]
) -> RDD[Result]:
    """Apply ``func`` like ``mapPartitions``, tuned for millisecond-scale tasks that run thousands of times.

    TCP acknowledgements and the worker's garbage collection after every task would otherwise take longer
    than the computation itself. The settings persist on the worker and do not affect results.
    """
    return rows.mapPartitionsWithIndex(partial(_run_partition_low_latency, func))


def _run_partition_low_latency(
    func: Callable[[Iterable], Iterable[Result]], _: int, rows: Iterable
) -> Iterable[Result]:
    for sock in _init_worker():
        for option in _LOW_LATENCY_TCP_OPTIONS:
            with suppress(OSError):
                sock.setsockopt(socket.IPPROTO_TCP, option, 1)
    return func(rows)


@cache
def _init_worker() -> list[socket.socket]:
    """Exempt loaded modules from garbage collection and return the worker's sockets. Runs once per process."""
    np.empty(_REUSED_BYTES, np.uint8)
    gc.collect()
    sockets = [obj for obj in gc.get_objects() if type(obj) is socket.socket]
    gc.freeze()
    return sockets


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
