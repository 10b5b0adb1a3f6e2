"""Queries that describe and maintain the film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.catalogue import effects, people, quality, standing, summary
from reelcast.plans import maintain, prepare
from reelcast.sources.tables import load
from reelcast.sources.workspace import new_folder


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, the release date, budget and revenue ranges, and the exact median revenue."""
    return summary.ranges_and_median(load(spark, data_dir, "films"))


def film_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films affected by each of ten data quality issues that would distort their features."""
    return quality.audit_data_quality(load(spark, data_dir, "films"))


def revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films in each of five revenue bands."""
    return summary.revenue_bands(load(spark, data_dir, "films"))


def roi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films in each ROI band: flop, break-even and profitable."""
    return summary.return_bands(load(spark, data_dir, "films"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate revenue quantiles, overall and per budget tier."""
    return summary.revenue_quantiles(load(spark, data_dir, "films"))


def genre_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, revenue, flops and median ROI by genre and release year."""
    return summary.genre_years(load(spark, data_dir, "films"))


def film_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's exact revenue percentile within the catalogue."""
    return standing.film_standing(load(spark, data_dir, "films"))


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit count, mean popularity and mean revenue of each director and actor."""
    return prepare.profile_people(
        load(spark, data_dir, "films"), new_folder(spark, "people")
    )


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 directors by mean popularity."""
    return people.get_most_popular_directors(load(spark, data_dir, "films"))


def actor_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 300 billed actors in name order."""
    return people.get_first_actors_by_name(load(spark, data_dir, "films"))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently listed production companies."""
    return people.get_most_mentioned_companies(load(spark, data_dir, "films"))


def approx_distinct_talent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of directors and actors, per release year and overall."""
    return people.count_people_by_year(load(spark, data_dir, "films"))


def talent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each director's and lead actor's effect on film ROI, controlling for the other role."""
    return effects.estimate_talent_effects(load(spark, data_dir, "films"))


def upsert_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the film updates into a stored film table and return the result."""
    films = load(spark, data_dir, "films")
    updates = load(spark, data_dir, "film_updates")
    return maintain.upsert(films, updates, new_folder(spark, "films"))
