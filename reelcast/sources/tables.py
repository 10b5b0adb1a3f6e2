"""Read Parquet input tables from a data directory and publish job results."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelcast import schemas
from reelcast.session import get_shuffle_partitions
from reelcast.sources import files
from reelcast.sources.versions import get_current_paths, new_version

INPUT_SCHEMAS = {
    "film_listings": schemas.LISTING,
    "film_fetches": schemas.FETCH,
    "films": schemas.FILM,
    "film_updates": schemas.FILM_UPDATE,
    "film_csv_records": schemas.CSV_RECORD,
    "scenarios": schemas.SCENARIO,
    "model_columns": schemas.MODEL_COLUMN,
}

_BATCH_BYTES_PER_TASK = 64 * 2**20


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a stream with its declared schema."""
    return read_stream(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_SCHEMAS[table_name]
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create a streaming DataFrame from a directory of Parquet files or a single file.

    If ``files_per_batch`` is not set, each micro-batch has a byte limit proportional to the number
    of shuffle partitions.
    """
    size_limit = {
        "maxBytesPerTrigger": _BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    }
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else size_limit
    )
    reader = spark.readStream.schema(schema).options(**rate_limit)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a published table or plain Parquet files, validating against ``schema`` if provided."""
    df = spark.read.parquet(*get_current_paths(spark, path))
    return df if schema is None else schemas.enforce_schema(df, schema, path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``path`` and read it back."""
    spark = df.sparkSession
    with new_version(spark, path, exposed=True) as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(*get_current_paths(spark, path))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, using Arrow to avoid Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
