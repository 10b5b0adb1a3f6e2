"""Read job output tables in any supported storage format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast import schemas
from reelcast.films import has_financials
from reelcast.sources import files
from reelcast.sources.csv_files import read_csv, read_foreign_csv
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.tables import read_table
from reelcast.sources.versions import get_current_version


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a published table, a keyed table, or plain Parquet or ``.csv`` files."""
    version = get_current_version(spark, path)
    table_format = version.notes.get("format") if version else None
    if table_format == "csv":
        return read_csv(spark, path, version.schema)
    if table_format == "keyed":
        return KeyedTable(spark, path, version.notes["key"]).read()
    if version is None and (
        path.endswith(".csv") or files.list_matching_names(spark, f"{path}/*.csv")
    ):
        return read_foreign_csv(spark, path)
    return read_table(spark, path)


def read_current_films(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed film table, keeping only films whose latest version has known financials.

    Excluded rows remain in the table so that a late-arriving older version cannot reinstate a film.
    """
    return read_output(spark, path).filter(has_financials())


def read_films(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw film table in any supported format and validate its schema."""
    version = get_current_version(spark, path)
    is_keyed_table = version is not None and version.notes.get("format") == "keyed"
    films = (
        read_current_films(spark, path) if is_keyed_table else read_output(spark, path)
    )
    return schemas.enforce_schema(films, schemas.FILM, path)
