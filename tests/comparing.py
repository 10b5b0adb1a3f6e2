"""Helpers for comparing Spark results with each other and with reference SQL results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelcast.queries.statements import render_statement
from reelcast.sources.tables import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            if (data_dir / f"{table}.parquet").exists():
                connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                    table
                )
        return pa.table(connection.sql(sql))


def run_reference_sql(name: str, data_dir: Path) -> pa.Table:
    return run_sql(render_statement(name), data_dir)


def index_by_key(df: DataFrame, key: str = "id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring order and comparing doubles within a tolerance."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and wanted is not None:
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    return actual == wanted
