"""A merge-on-read table whose upsert and delete costs scale with the number of changed rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, StructType

from reelcast.operators.joins import make_key_filter
from reelcast.operators.ranking import get_latest_per_key
from reelcast.schemas import enforce_schema
from reelcast.session import get_shuffle_partitions
from reelcast.sources import files
from reelcast.sources.tables import create_small_dataframe
from reelcast.sources.versions import (
    Version,
    get_current_version,
    new_version,
    version_folder,
)
from reelcast.sources.workspace import cached

_TOMBSTONE_COLUMN = "_deleted"

# Ratio of total change set size to snapshot size above which rewriting the snapshot is worthwhile.
_COMPACTION_RATIO = 0.25

# Lookups of up to this many keys use an IN filter, which enables bucket pruning and row group skipping.
_MAX_IN_LIST_KEYS = 256


class KeyedTable:
    """A table with one row per key, stored as a full Parquet snapshot plus subsequent change sets.

    Each write commits one version (see :mod:`reelcast.sources.versions`), so writes are atomic.
    Reads merge the change sets with the snapshot. Once ``max_change_sets`` have accumulated, they
    are compacted into one; the snapshot is rewritten only if they are large relative to it.

    The snapshot is bucketed and sorted by key, so reads and lookups never shuffle it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_change_sets: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_change_sets = max_change_sets

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return get_current_version(self.spark, self.path) is not None

    def created(self, schema: StructType) -> KeyedTable:
        """Create an empty table with ``schema`` if it does not exist, and return ``self``."""
        if not self.exists():
            self.replace(create_small_dataframe(self.spark, [], schema))
        return self

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch was already merged, to detect replays after a stream restart."""
        version = get_current_version(self.spark, self.path)
        last_batch_id = version.notes["batch_id"] if version else None
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(self) -> DataFrame:
        """Read the current version of the table. The next write does not affect the result."""
        return self._overlay(lambda df: df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the distinct keys in ``keys_df``, which should be cheap to evaluate repeatedly."""
        keys_df, first_key_col = keys_df.select(*self.key), self.key[0]
        filter_by_keys = make_key_filter(keys_df)
        key_values = [
            row[0] for row in keys_df.select(first_key_col).take(_MAX_IN_LIST_KEYS + 1)
        ]
        pushdown_filter = (
            col(first_key_col).isin(key_values)
            if len(key_values) <= _MAX_IN_LIST_KEYS
            else lit(True)
        )
        return self._overlay(lambda df: filter_by_keys(df.filter(pushdown_filter)))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, [], batch_id)

    def merge(
        self,
        df: DataFrame,
        *,
        delete_if: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``delete_if`` delete their key instead."""
        version = self._current()
        df = enforce_schema(df, version.schema, f"changes to {self.path}")
        base_layers = version.layers
        self._write(
            df.withColumn(
                _TOMBSTONE_COLUMN, lit(False) if delete_if is None else delete_if
            ),
            base_layers,
            batch_id,
        )
        if len(base_layers) >= self.max_change_sets:
            self._compact()

    def merge_newer(self, df: DataFrame, version_cols: Sequence[str]) -> None:
        """Upsert the latest row per key by ``version_cols``, unless the stored row is at least as recent.

        The merge is idempotent, and its result does not depend on arrival order.
        """
        with cached(get_latest_per_key(df, self.key, version_cols)) as latest_df:
            self.merge(
                filter_newer_rows(
                    latest_df, self.lookup(latest_df), self.key, version_cols
                )
            )

    def _compact(self) -> None:
        version = self._current()
        snapshot_size, *change_sizes = (
            files.size_in_bytes(self.spark, folder) for folder in self._layers(version)
        )
        if sum(change_sizes) > _COMPACTION_RATIO * snapshot_size:
            self.replace(self.read(), version.notes["batch_id"])
        else:
            self._write(
                self._newest(self._changes(version)),
                version.notes["lies_on"][:1],
                version.notes["batch_id"],
            )

    def _current(self) -> Version:
        version = get_current_version(self.spark, self.path)
        if version is None:
            raise FileNotFoundError(f"No table is stored at {self.path}.")
        return version

    def _layers(self, version: Version) -> list[str]:
        """Return the snapshot and change set directories, oldest first."""
        return [version_folder(self.path, number) for number in version.layers]

    def _changes(self, version: Version) -> DataFrame:
        reader = self.spark.read.schema(
            version.schema.add(_TOMBSTONE_COLUMN, BooleanType())
        )
        change_sets = enumerate(self._layers(version)[1:])
        change_dfs = (
            reader.parquet(folder).withColumn("_layer", lit(index))
            for index, folder in change_sets
        )
        return reduce(DataFrame.unionByName, change_dfs)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(changes, self.key, ["_layer"])
            .select(*changes.columns)
            .drop("_layer")
        )

    def _overlay(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``filter_fn`` to the snapshot and the change sets, then merge them."""
        version = self._current()
        df = filter_fn(self._snapshot(version))
        if version.notes["lies_on"]:
            changes = filter_fn(self._changes(version))
            changed_keys = changes.select(*self.key).repartition(
                version.notes["buckets"], *self.key
            )
            unchanged_df = df.join(changed_keys, self.key, "left_anti")
            df = unchanged_df.unionByName(
                self._newest(changes)
                .filter(~col(_TOMBSTONE_COLUMN))
                .drop(_TOMBSTONE_COLUMN)
            )
        return df.select(*version.schema.names)

    def _snapshot(self, version: Version) -> DataFrame:
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        bucket_clause = f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {version.notes['buckets']} BUCKETS"
        escaped_path = (
            self._absolute(self._layers(version)[0])
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_catalog_table(self.spark) as table_name:
            columns_ddl = version.schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return self.spark.table(table_name)

    def _write(
        self, df: DataFrame, base_layers: list[int], batch_id: int | None
    ) -> None:
        num_buckets = (
            self._current().notes["buckets"]
            if base_layers
            else get_shuffle_partitions(self.spark)
        )
        metadata = {
            "schema": df.drop(_TOMBSTONE_COLUMN).schema.jsonValue(),
            "lies_on": base_layers,
            "batch_id": batch_id,
        }
        with new_version(
            self.spark,
            self.path,
            format="keyed",
            key=self.key,
            buckets=num_buckets,
            **metadata,
        ) as folder:
            if base_layers:
                df.write.parquet(folder)
            else:
                writer = (
                    df.repartition(num_buckets, *self.key)
                    .write.bucketBy(num_buckets, *self.key)
                    .sortBy(*self.key)
                )
                with _temp_catalog_table(self.spark) as table_name:
                    writer.saveAsTable(
                        table_name, format="parquet", path=self._absolute(folder)
                    )

    def _absolute(self, folder: str) -> str:
        """Return a fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
        fs, hadoop_path = files.resolve(self.spark, folder)
        return fs.makeQualified(hadoop_path).toString()


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop the table on exit, leaving its files in place.

    This is needed because Spark only supports bucketing for catalog tables.
    """
    table_name = f"reelcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def filter_newer_rows(
    df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of ``df`` whose key is missing from ``existing_df`` or has a lower version there."""
    existing_versions = existing_df.select(*key, struct(*version_cols).alias("_known"))
    is_newer = col("_known").isNull() | (struct(*version_cols) > col("_known"))
    return df.join(existing_versions, list(key), "left").filter(is_newer).drop("_known")
