"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.features.tables import FEATURES
from reelcast.models.linear import fit_ridge
from reelcast.models.selection import RIDGE
from reelcast.models.split import is_test
from reelcast.models.store import save_model
from reelcast.plans.prepare import profile_people
from reelcast.queries.features import build_model_table
from reelcast.sources.tables import load, load_stream
from reelcast.sources.workspace import new_folder
from reelcast.streaming import fetches, forecasts, totals


def stream_film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw film table incrementally from the fetch stream."""
    output_dir = new_folder(spark, "film-stream")
    fetches.maintain_films(
        load_stream(spark, data_dir, "film_fetches"), output_dir
    ).awaitTermination()
    return fetches.read_films(spark, output_dir)


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and outcome incrementally from the fetch stream."""
    output_dir = new_folder(spark, "outcome-stream")
    fetches.maintain_outcomes(
        load_stream(spark, data_dir, "film_fetches"), output_dir
    ).awaitTermination()
    return fetches.outcome_table(spark, output_dir).read()


def stream_month_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases and blockbusters per month incrementally from the film update stream."""
    output_dir = new_folder(spark, "month-stream")
    films = load(spark, data_dir, "films")
    updates = load_stream(spark, data_dir, "film_updates")
    totals.MONTH_COUNTS.maintain(films, updates, output_dir).awaitTermination()
    return totals.MONTH_COUNTS.table(spark, output_dir).read()


def stream_person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build director and actor profiles incrementally from the film update stream."""
    output_dir = new_folder(spark, "profile-stream")
    films = load(spark, data_dir, "films")
    updates = load_stream(spark, data_dir, "film_updates")
    totals.PERSON_TOTALS.maintain(films, updates, output_dir).awaitTermination()
    return totals.read_profiles(spark, output_dir)


def stream_scenario_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model, then use it to score the stream of submitted scenarios."""
    output_dir = new_folder(spark, "forecast-stream")
    save_model(
        spark,
        RIDGE,
        fit_ridge(build_model_table(spark, data_dir).filter(~is_test()), FEATURES),
        output_dir,
    )
    profiles = profile_people(load(spark, data_dir, "films"), output_dir)
    scenarios = load_stream(spark, data_dir, "scenarios")
    forecasts.score_scenario_stream(
        scenarios, profiles, model_folder=output_dir, output=output_dir
    ).awaitTermination()
    return forecasts.forecast_table(spark, output_dir).read()
