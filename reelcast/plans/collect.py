"""Jobs that produce the raw film table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelcast import schemas
from reelcast.catalogue import summary
from reelcast.collection import csv_records, extraction, progress
from reelcast.collection.candidates import POPULARITY_PAGES, choose_candidates
from reelcast.films import has_financials
from reelcast.operators.joins import filter_by_keys
from reelcast.sources.csv_files import publish_csv
from reelcast.sources.tables import publish
from reelcast.sources.workspace import materialize

log = logging.getLogger(__name__)


def collect(
    listings: DataFrame,
    fetches: DataFrame,
    output_dir: str,
    popularity_pages: int = POPULARITY_PAGES,
) -> DataFrame:
    """Flatten the candidates' latest documents and keep the films with known budget and revenue.

    Publishes ``films`` and ``films_csv``, logs a summary and returns the films.
    """
    candidate_ids = materialize(
        choose_candidates(listings, popularity_pages).select(
            col("id").alias("film_id")
        ),
        "wanted",
    )
    films = extraction.flatten_documents(
        filter_by_keys(fetches, candidate_ids, spread_by=["fetch_id"])
    )
    films = publish(films.filter(has_financials()), f"{output_dir}/films")
    publish_csv(films, f"{output_dir}/films_csv")
    _log_summary(films)
    return films


def _log_summary(films: DataFrame) -> None:
    stats = summary.ranges(films).first()
    if not stats.film_count:
        log.warning("No film was collected.")
        return
    log.info(
        "Collected %(film_count)d films, released %(first_release)s to %(last_release)s, with budgets of "
        "$%(min_budget)d to $%(max_budget)d and revenues of $%(min_revenue)d to $%(max_revenue)d.",
        stats.asDict(),
    )
    log.info("Films by revenue: %s", dict(summary.revenue_bands(films).collect()))
    log.info("Films by return: %s", dict(summary.return_bands(films).collect()))


def flatten(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Flatten the whole archive in one scan. Publishes ``films`` and the failed fetches as ``quarantine``."""
    validated = materialize(
        extraction.validate_and_extract(fetches, *extraction.ALL_EXTRACTORS),
        "judged-fetches",
    )
    publish(extraction.get_failed_fetches(validated), f"{output_dir}/quarantine")
    return publish(
        extraction.get_latest_successful_fetches(validated).select(*schemas.FILM.names),
        f"{output_dir}/films",
    )


def ingest_csv(records: DataFrame, output_dir: str) -> DataFrame:
    """Parse CSV records, publish ``films`` and ``quarantine``, and return every record with its parse status."""
    parsed = materialize(csv_records.parse_records(records), "typed-records")
    is_valid = col("status") == csv_records.OK
    publish(parsed.filter(is_valid).select(*schemas.FILM.names), f"{output_dir}/films")
    publish(
        parsed.filter(~is_valid).select(*schemas.CSV_RECORD.names, "status"),
        f"{output_dir}/quarantine",
    )
    return parsed.select("record_id", "status", *schemas.FILM.names)


def plan_fetches(
    listings: DataFrame, fetches: DataFrame, films: DataFrame, output_dir: str
) -> DataFrame:
    """Publish the ``work_list`` of films to fetch in the next collection run."""
    return publish(
        progress.get_pending_fetches(listings, fetches, films),
        f"{output_dir}/work_list",
    )
