"""Queries for candidate selection, fetch tracking, document flattening and CSV import and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.collection import candidates, extraction, progress, revisions
from reelcast.plans import collect
from reelcast.sources.csv_files import publish_csv
from reelcast.sources.tables import load
from reelcast.sources.workspace import new_folder


def candidates_most_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 400 most popular English-language theatrical films."""
    return candidates.select_most_popular(load(spark, data_dir, "film_listings"))


def candidates_most_voted_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 140 films by vote count for each year from 2010 to 2024."""
    return candidates.select_most_voted_per_year(load(spark, data_dir, "film_listings"))


def candidates_lowest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 280 lowest-revenue feature films that meet the minimum vote count."""
    return candidates.select_lowest_revenue(load(spark, data_dir, "film_listings"))


def candidates_highest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 380 highest-revenue films that meet the minimum vote count."""
    return candidates.select_highest_revenue(load(spark, data_dir, "film_listings"))


def select_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the four candidate lists in fetch order and deduplicate, keeping each film's first occurrence."""
    return candidates.choose_candidates(load(spark, data_dir, "film_listings"))


def collect_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw film table from candidates whose latest document has both budget and revenue."""
    listings = load(spark, data_dir, "film_listings")
    fetches = load(spark, data_dir, "film_fetches")
    return collect.collect(listings, fetches, new_folder(spark, "collection"))


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected, requested, fetched, retained and loss-making films per strategy."""
    return progress.build_collection_funnel(
        load(spark, data_dir, "film_listings"), load(spark, data_dir, "film_fetches")
    )


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed films that still need to be fetched when collection resumes."""
    tables = (
        load(spark, data_dir, name)
        for name in ("film_listings", "film_fetches", "films")
    )
    return collect.plan_fetches(*tables, new_folder(spark, "pending"))


def quarantined_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that produced no valid document, with the failure reason."""
    return extraction.get_failed_fetches(
        extraction.validate_and_extract(load(spark, data_dir, "film_fetches"))
    )


def flatten_film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw film table for the whole archive from each film's latest valid document."""
    return collect.flatten(
        load(spark, data_dir, "film_fetches"), new_folder(spark, "flattened")
    )


def extract_film_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's basic attributes, franchise flag and marketing text metrics."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.basics
    )


def extract_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's genres and first companies and keywords as delimited strings, with total counts."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.name_lists
    )


def extract_director_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's first director and three top-billed actors with their popularity."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.director_and_cast
    )


def extract_crew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's writer and producer counts and the popularity of its key crew."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.crew
    )


def extract_us_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's US age rating and release country count."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.us_certification
    )


def extract_trailer_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's video counts and the lead time from its first trailer or teaser to release."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.trailer_timing
    )


def extract_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film's external IDs, social channels, translations, production countries and languages."""
    return extraction.extract_latest(
        load(spark, data_dir, "film_fetches"), extraction.reach
    )


def pre_release_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each film from the latest document fetched before its release."""
    return revisions.get_latest_before_release(load(spark, data_dir, "film_fetches"))


def document_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in revenue, votes, videos and translations between each film's fetches."""
    return revisions.compute_growth_between_fetches(
        load(spark, data_dir, "film_fetches")
    )


def ingest_film_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into the film schema, with a rejection reason for each invalid record."""
    return collect.ingest_csv(
        load(spark, data_dir, "film_csv_records"), new_folder(spark, "ingested")
    )


def export_films_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film table to CSV and read it back."""
    return publish_csv(load(spark, data_dir, "films"), new_folder(spark, "exported"))
