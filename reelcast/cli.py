"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelcast import schemas
from reelcast.collection.candidates import POPULARITY_PAGES
from reelcast.models.base import EmptyTrainingSetError
from reelcast.models.selection import TrainingSettings
from reelcast.models.trees.grid import MAX_BINS
from reelcast.plans import collect, maintain, prepare, score, train
from reelcast.plans.end_to_end import STAGES, ForecastRun, StageNotReadyError
from reelcast.queries.index import QUERIES
from reelcast.session import build_session
from reelcast.sources.csv_files import publish_csv, read_csv_records
from reelcast.sources.documents import read_document_files
from reelcast.sources.outputs import read_films, read_output
from reelcast.sources.tables import publish, read_stream, read_table
from reelcast.sources.workspace import scratch_scope
from reelcast.streaming import fetches, forecasts, totals

Job = Callable[[SparkSession, argparse.Namespace], None]

_OPTIONS: dict[str, dict[str, Any]] = {
    "listings": {"required": True, "help": "Parquet table of catalogue listings"},
    "fetches": {
        "required": True,
        "help": "Parquet table of fetches, or a folder of JSON documents",
    },
    "fetches-format": {
        "choices": ("parquet", "json", "json-lines"),
        "default": "parquet",
    },
    "records": {
        "required": True,
        "help": "folder of CSV files with headers, or a Parquet table of records",
    },
    "records-format": {"choices": ("csv", "parquet"), "default": "csv"},
    "films": {
        "required": True,
        "help": "raw film table: Parquet files, or the output of another job",
    },
    "updates": {"required": True, "help": "Parquet table of film updates"},
    "scenarios": {"required": True, "help": "Parquet table of scenarios"},
    "model-table": {
        "required": True,
        "help": "the engineer job's model_table, or Parquet or CSV files like it",
    },
    "max-bins": {
        "type": int,
        "default": MAX_BINS,
        "help": "the most bins per feature that trees split between",
    },
    "models": {"required": True, "help": "model folder"},
    "table": {
        "required": True,
        "help": "stored table to merge into; it is created from the films",
    },
    "output": {"required": True, "help": "folder for the results"},
    "popularity-pages": {
        "type": int,
        "default": POPULARITY_PAGES,
        "help": "pages of popular films to take",
    },
    "also-csv": {"action": "store_true", "help": "write the tables as CSV as well"},
    "stage": {"choices": STAGES, "help": "run only this stage, even if it is finished"},
    "interval": {
        "help": "keep running with this trigger, such as '1 minute'; else end when caught up"
    },
    "files-per-batch": {
        "type": int,
        "help": "the most input files in one batch; else batches are bounded in bytes",
    },
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "data": {
        "required": True,
        "help": "folder with the input tables as <table>.parquet",
    },
}
_JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}
_STREAM_OPTIONS = ("output", "interval", "files-per-batch")


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


def _read_fetches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.fetches_format == "parquet":
        return read_table(spark, args.fetches, schemas.FETCH)
    return read_document_files(
        spark, args.fetches, one_per_line=args.fetches_format == "json-lines"
    )


@_register_job(
    "collect", "listings", "fetches", "fetches-format", "output", "popularity-pages"
)
def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Choose candidates and write the raw table of those with known budget and revenue."""
    listings = read_table(spark, args.listings, schemas.LISTING)
    collect.collect(
        listings, _read_fetches(spark, args), args.output, args.popularity_pages
    )


@_register_job("flatten", "fetches", "fetches-format", "output")
def _flatten(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten all film documents and quarantine the broken ones."""
    collect.flatten(_read_fetches(spark, args), args.output)


@_register_job(
    "plan-fetches", "listings", "fetches", "fetches-format", "films", "output"
)
def _plan_fetches(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the films that still have to be requested."""
    listings = read_table(spark, args.listings, schemas.LISTING)
    collect.plan_fetches(
        listings, _read_fetches(spark, args), read_films(spark, args.films), args.output
    )


@_register_job("ingest-csv", "records", "records-format", "output")
def _ingest_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Type raw CSV records as films and quarantine those that do not fit."""
    if args.records_format == "csv":
        collect.ingest_csv(read_csv_records(spark, args.records), args.output)
    else:
        collect.ingest_csv(
            read_table(spark, args.records, schemas.CSV_RECORD), args.output
        )


@_register_job("export-csv", "films", "output")
def _export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw film table as CSV files."""
    publish_csv(read_films(spark, args.films), args.output)


@_register_job("engineer", "films", "output", "also-csv")
def _engineer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the engineered table and the model table."""
    prepare.engineer(read_films(spark, args.films), args.output, also_csv=args.also_csv)


@_register_job("scale", "model-table", "output")
def _scale(spark: SparkSession, args: argparse.Namespace) -> None:
    """Standardise the model table by its training films."""
    prepare.scale(read_output(spark, args.model_table), args.output)


@_register_job("profile-people", "films", "output")
def _profile_people(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lookup table of directors and actors."""
    prepare.profile_people(read_films(spark, args.films), args.output)


@_register_job("train", "model-table", "models", "max-bins")
def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and compare four regressors and save the best."""
    settings = TrainingSettings(max_bins=args.max_bins)
    train.train(read_output(spark, args.model_table), args.models, settings).show(
        truncate=False
    )


@_register_job("tune", "model-table", "models", "max-bins")
def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate boosting settings and save the best under <models>/tuned."""
    train.tune(
        read_output(spark, args.model_table), args.models, max_bins=args.max_bins
    )


@_register_job("validate", "scenarios", "output")
def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Separate valid scenarios from those outside the planning form's ranges."""
    score.validate(read_table(spark, args.scenarios), args.output)


@_register_job("score", "scenarios", "films", "models", "output")
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write forecasts, factors, similar films and recommendations for all scenarios."""
    score.score(
        read_table(spark, args.scenarios),
        read_films(spark, args.films),
        args.models,
        args.output,
    )


@_register_job(
    "run", "fetches", "fetches-format", "scenarios", "output", "stage", "max-bins"
)
def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from documents to forecasts, skipping the stages that an earlier run finished on the same input."""
    settings = TrainingSettings(max_bins=args.max_bins)
    run = ForecastRun(
        spark,
        args.output,
        _read_fetches(spark, args),
        read_table(spark, args.scenarios),
        settings,
    )
    if args.stage:
        run.run_stage(args.stage)
    else:
        run.run()


@_register_job("upsert", "films", "updates", "table")
def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge film updates into a stored film table."""
    maintain.upsert(
        read_films(spark, args.films), read_table(spark, args.updates), args.table
    )


@_register_job("refresh-history", "films", "updates", "output")
def _refresh_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge film updates into a stored history table and write the changed track records."""
    maintain.refresh_history(
        read_films(spark, args.films), read_table(spark, args.updates), args.output
    )


@_register_job("stream-films", "fetches", *_STREAM_OPTIONS)
def _stream_films(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the raw film table current while fetches arrive."""
    stream = read_stream(spark, args.fetches, schemas.FETCH, args.files_per_batch)
    fetches.maintain_films(stream, args.output, args.interval).awaitTermination()


@_register_job("stream-outcomes", "fetches", *_STREAM_OPTIONS)
def _stream_outcomes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count arriving fetches per day and outcome."""
    stream = read_stream(spark, args.fetches, schemas.FETCH, args.files_per_batch)
    fetches.maintain_outcomes(stream, args.output, args.interval).awaitTermination()


@_register_job("stream-months", "films", "updates", *_STREAM_OPTIONS)
def _stream_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep monthly release counts current while film updates arrive."""
    _stream_aggregates(totals.MONTH_COUNTS, spark, args)


@_register_job("stream-people", "films", "updates", *_STREAM_OPTIONS)
def _stream_people(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep director and actor profiles current while film updates arrive."""
    _stream_aggregates(totals.PERSON_TOTALS, spark, args)


def _stream_aggregates(
    aggregates: totals.FilmTotals, spark: SparkSession, args: argparse.Namespace
) -> None:
    stream = read_stream(spark, args.updates, schemas.FILM_UPDATE, args.files_per_batch)
    aggregates.maintain(
        read_films(spark, args.films), stream, args.output, args.interval
    ).awaitTermination()


@_register_job("stream-forecasts", "scenarios", "films", "models", *_STREAM_OPTIONS)
def _stream_forecasts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score scenarios as they arrive."""
    profiles = prepare.profile_people(read_films(spark, args.films), args.output)
    stream = read_stream(spark, args.scenarios, schemas.SCENARIO, args.files_per_batch)
    forecasts.score_scenario_stream(
        stream, profiles, args.models, args.output, args.interval
    ).awaitTermination()


@_register_job("query", "name", "data", "output")
def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and write its result."""
    publish(QUERIES[args.name](spark, args.data), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelcast", description="Film revenue analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, exiting with a one-line error message on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.job(spark, args)
    except (
        FileNotFoundError,
        EmptyTrainingSetError,
        schemas.SchemaError,
        StageNotReadyError,
    ) as error:
        raise SystemExit(f"reelcast: {error}") from error
