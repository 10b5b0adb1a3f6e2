"""Streaming queries over incoming fetches. No watermark is set, because late data must never be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelcast import schemas
from reelcast.collection.extraction import (
    ALL_EXTRACTORS,
    validate_and_extract,
    get_successful_fetches,
)
from reelcast.collection.progress import count_daily_outcomes
from reelcast.sources.documents import FETCH_ORDER
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.outputs import read_current_films
from reelcast.streaming.runner import start


def maintain_films(
    fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each film's latest flattened document into ``<output>/films``. That table is the only state."""
    documents = get_successful_fetches(validate_and_extract(fetches, *ALL_EXTRACTORS))
    table = KeyedTable(fetches.sparkSession, f"{output}/films", ["id"]).created(
        documents.schema
    )
    return start(
        documents,
        lambda batch_df, _: table.merge_newer(batch_df, FETCH_ORDER),
        output,
        interval,
    )


def read_films(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw film table written by :func:`maintain_films`, with each row's source ``fetch_id``."""
    return read_current_films(spark, f"{output}/films").select(
        *schemas.FILM.names, "fetch_id"
    )


def outcome_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of counts written by :func:`maintain_outcomes`."""
    return KeyedTable(spark, f"{output}/outcomes", ["fetch_day", "outcome"])


def maintain_outcomes(
    fetches: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct fetch counts per day and outcome. Each micro-batch upserts the totals that changed."""
    totals = count_daily_outcomes(fetches)
    table = outcome_table(fetches.sparkSession, output).created(totals.schema)
    return start(totals, lambda batch_df, _: table.merge(batch_df), output, interval)
