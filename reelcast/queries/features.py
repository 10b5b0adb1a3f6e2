"""Feature engineering queries for catalogue films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.features import (
    competition,
    content,
    history,
    marketing,
    money,
    tables,
    talent,
    timing,
)
from reelcast.films import dated_films, has_financials, filter_usable_films
from reelcast.functions.columns import alias_columns
from reelcast.plans import maintain
from reelcast.sources.tables import load
from reelcast.sources.workspace import new_folder


def release_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar and season features for films with a valid release date."""
    films = dated_films(load(spark, data_dir, "films"))
    return films.select(
        "id", "release_date", *alias_columns(timing.calendar_features())
    )


def genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 18 genre flags per film."""
    return load(spark, data_dir, "films").select(
        "id", *alias_columns(content.genre_features())
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven theme flags per film."""
    return load(spark, data_dir, "films").select(
        "id", *alias_columns(content.theme_features())
    )


def studio_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute major studio and studio group flags per film."""
    return load(spark, data_dir, "films").select(
        "id", *alias_columns(content.studio_features())
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each title and flag titles that suggest a sequel."""
    return load(spark, data_dir, "films").select(
        "id", *alias_columns(content.title_features())
    )


def certification_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's normalized age rating and rating flags."""
    return load(spark, data_dir, "films").select(
        "id", *alias_columns(content.certification_features())
    )


def star_power_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined popularity of each film's director and billed actors."""
    return load(spark, data_dir, "films").select(
        "id", *alias_columns(talent.star_power_features())
    )


def crew_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's crew popularity and production team size."""
    films = load(spark, data_dir, "films")
    return films.select("id", *alias_columns(talent.crew_features(films.columns)))


def marketing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's trailer, campaign timing, social media and reach features."""
    films = load(spark, data_dir, "films")
    return films.select(
        "id", *alias_columns(marketing.marketing_features(films.columns))
    )


def budget_and_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget tier, log revenue, profit and ROI for films with known budget and revenue."""
    films = load(spark, data_dir, "films").filter(has_financials())
    return films.select(
        "id", *alias_columns(money.budget_features() | money.outcome_columns())
    )


def director_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for each film from its director's prior films."""
    history_df = history.track_record(
        filter_usable_films(load(spark, data_dir, "films")), "director"
    )
    return history_df.select("id", *alias_columns(history.director_features()))


def lead_actor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for each film from its lead actor's prior lead roles."""
    history_df = history.track_record(
        filter_usable_films(load(spark, data_dir, "films")), "lead_actor"
    )
    return history_df.select("id", *alias_columns(history.lead_actor_features()))


def strict_prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time director and lead actor features from strictly earlier release dates."""
    return history.build_point_in_time_features(
        filter_usable_films(load(spark, data_dir, "films"))
    )


def billed_cast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for all three billed actors from their prior films in any billing position."""
    return history.build_billed_cast_features(
        filter_usable_films(load(spark, data_dir, "films"))
    )


def refresh_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into a stored history table and return the films whose history features changed."""
    films = load(spark, data_dir, "films")
    updates = load(spark, data_dir, "film_updates")
    return maintain.refresh_history(films, updates, new_folder(spark, "history"))


def month_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the releases and blockbusters in each film's calendar month."""
    films = competition.with_month_competition(
        filter_usable_films(load(spark, data_dir, "films"))
    )
    return films.select("id", "movies_same_month", "blockbusters_same_month")


def release_window_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the competing releases within two weeks of each film's release date."""
    return competition.aggregate_competing_releases(
        filter_usable_films(load(spark, data_dir, "films"))
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for usable films, with 55 raw and 82 derived columns."""
    return tables.build_feature_table(load(spark, data_dir, "films"))


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table for usable films, with 103 non-null features and the log revenue target."""
    return tables.model_table(engineer_features(spark, data_dir))
