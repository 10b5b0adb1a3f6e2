"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelcast.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelcast-", ignore_cleanup_errors=True)


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder for reliable checkpoints, unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


class ScratchSpace:
    """Allocates scratch folders under the shared folder. As a context manager, deletes only those on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def new_folder(self, prefix: str) -> str:
        """Return a unique folder path and track it for cleanup."""
        folder = f"{get_shared_folder(self._spark)}/{prefix}-{uuid.uuid4().hex}"
        self._made.append(folder)
        return folder

    def materialize(self, df: DataFrame, prefix: str) -> DataFrame:
        """Write ``df`` to a new folder as Parquet and read it back."""
        folder = self.new_folder(prefix)
        df.write.parquet(folder)
        fs, hadoop_path = files.resolve(self._spark, folder)
        fs.deleteOnExit(hadoop_path)
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    def clear(self, keep_newest: int = 0) -> None:
        """Delete the allocated folders, oldest first, retaining the last ``keep_newest``."""
        while len(self._made) > keep_newest:
            fs, hadoop_path = files.resolve(self._spark, self._made.pop(0))
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


_active_scratch: ContextVar[ScratchSpace | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written within this scope on exit.

    Outside a scope, a returned DataFrame may still depend on them, so materialized tables are retained
    until the application exits, and folders from :func:`new_folder` are never deleted.
    """
    with ScratchSpace(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (_active_scratch.get() or ScratchSpace(spark)).new_folder(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    Unlike ``checkpoint()``, this gives downstream queries column pruning and accurate size estimates.
    """
    return (_active_scratch.get() or ScratchSpace(df.sparkSession)).materialize(
        df, prefix
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
