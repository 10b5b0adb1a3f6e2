"""Builders for small test inputs. All people, companies and films are fictional."""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcast import schemas

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
MILLION = 1_000_000


def make_film(film_id: int, **overrides) -> dict:
    empty_row = {
        field.name: None if field.dataType == schemas.STRING else 0
        for field in schemas.FILM
    }
    defaults = {
        "id": film_id,
        "title": "Film",
        "budget": MILLION,
        "revenue": MILLION,
        "release_date": "2020-01-01",
    }
    return empty_row | defaults | overrides


def update(update_id: int, film_id: int, hour: int = 0, **overrides) -> dict:
    return {
        "update_id": update_id,
        "collected_at": START_TIME + timedelta(hours=hour),
        **make_film(film_id, **overrides),
    }


def make_listing(film_id: int, **overrides) -> dict:
    defaults = {
        "id": film_id,
        "title": "Film",
        "popularity": 1.0,
        "vote_count": 100,
        "original_language": "en",
    }
    return (
        defaults
        | {"release_date": date(2020, 1, 1), "runtime": 90, "revenue": MILLION}
        | overrides
    )


def make_fetch(
    fetch_id: int,
    film_id: int,
    body: dict | str | None,
    hour: float = 0,
    status: int | None = 200,
) -> dict:
    text = json.dumps({"id": film_id} | body) if isinstance(body, dict) else body
    fetched_at = START_TIME + timedelta(hours=hour)
    return {
        "fetch_id": fetch_id,
        "film_id": film_id,
        "fetched_at": fetched_at,
        "http_status": status,
        "body": text,
    }


def make_scenario(scenario_id: int, **overrides) -> dict:
    defaults = {
        "scenario_id": scenario_id,
        "submitted_at": START_TIME,
        "title": "Plan",
        "budget": 50 * MILLION,
    }
    return (
        defaults
        | {
            "runtime": 110,
            "certification": "PG",
            "is_franchise": 0,
            "release_date": date(2026, 3, 2),
        }
        | overrides
    )


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(rows: list[dict], schema: StructType, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
