"""Command-line entry point that runs one corpus query and publishes its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelcast.llm import queries
from reelcast.session import build_session
from reelcast.sources.tables import publish
from reelcast.sources.workspace import scratch_scope

_QUERIES = (
    queries.url_verdicts,
    queries.main_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="reelcast.llm", description="Prepare text for training language models."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="folder with the input tables as <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        publish(queries_by_name[args.query](spark, args.data), args.output)


if __name__ == "__main__":
    main()
