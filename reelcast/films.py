"""Definitions shared by all jobs: film filters, genres, ratings, seasons and budget tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reelcast.functions.dates import parse_strict_date

# Genres with a dedicated flag column.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science Fiction",
    "Thriller",
    "War",
    "Western",
)

# US age ratings with a dedicated flag column, and the family-friendly subset.
MAIN_RATINGS = ("G", "PG", "PG-13", "R")
FAMILY_RATINGS = ("G", "PG")

# Peak and off-peak release months by attendance.
SUMMER_MONTHS = (5, 6, 7, 8)
HOLIDAY_MONTHS = (11, 12)
OFF_PEAK_MONTHS = (1, 2, 9)

# Inclusive lower bounds of the mid and blockbuster budget tiers, in dollars.
MID_BUDGET = 15_000_000
BLOCKBUSTER_BUDGET = 100_000_000

# Billing positions stored in the raw table; the first is the lead actor.
ACTOR_SLOTS = (1, 2, 3)


def has_financials() -> Column:
    """Check whether budget and revenue are both known. The raw table stores unknown amounts as 0."""
    return (col("budget") > 0) & (col("revenue") > 0)


def is_blockbuster() -> Column:
    """Check whether the budget is in the blockbuster tier."""
    return col("budget") >= BLOCKBUSTER_BUDGET


def is_flop() -> Column:
    """Check whether revenue is less than the budget."""
    return col("revenue") < col("budget")


def budget_tier() -> Column:
    """Classify the budget as 'low', 'mid' or 'blockbuster'."""
    return (
        when(col("budget") < MID_BUDGET, "low")
        .when(is_blockbuster(), "blockbuster")
        .otherwise("mid")
    )


def dated_films(films: DataFrame) -> DataFrame:
    """Parse ``release_date`` from string to date and drop films where it is missing or invalid."""
    parsed = films.withColumn("release_date", parse_strict_date(col("release_date")))
    return parsed.filter(col("release_date").isNotNull())


def filter_usable_films(films: DataFrame) -> DataFrame:
    """Return films usable for training: those with a valid release date and known budget and revenue."""
    return dated_films(films.filter(has_financials()))
