"""Collection progress metrics: fetch outcomes, the collection funnel and pending fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from reelcast.collection.candidates import STRATEGIES, choose_candidates
from reelcast.films import has_financials, is_flop
from reelcast.functions.columns import or_default
from reelcast.functions.dates import utc_day
from reelcast.operators.ranking import get_latest_per_key
from reelcast.sources.documents import FETCH_ORDER, failure_reason, with_document

MAX_ATTEMPTS = 3


def _with_financials(fetches: DataFrame) -> DataFrame:
    return with_document(fetches, ["budget", "revenue"]).select(
        "*", "document.budget", "document.revenue"
    )


def count_daily_outcomes(fetches: DataFrame) -> DataFrame:
    """Count distinct fetches by UTC day and outcome. Supports batch and streaming input."""
    outcome = coalesce(
        failure_reason(), when(has_financials(), "complete").otherwise("no_amounts")
    )
    return (
        _with_financials(fetches)
        .select(
            "fetch_id",
            utc_day(col("fetched_at")).alias("fetch_day"),
            outcome.alias("outcome"),
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("fetch_day", "outcome")
        .agg(count("*").alias("fetches"))
    )


def build_collection_funnel(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Count films per strategy at each funnel stage: candidate, requested, has document, has financials, flop."""
    candidates = choose_candidates(listings).select(
        col("id").alias("film_id"), "strategy"
    )
    fetch_results = _with_financials(
        fetches.join(broadcast(candidates), "film_id")
    ).select(
        "film_id",
        "strategy",
        col("document").isNotNull().alias("has_document"),
        *FETCH_ORDER,
        "budget",
        "revenue",
    )
    # Keep each film's furthest stage: prefer a document, then a failed fetch, then the unfetched candidate.
    stages = fetch_results.unionByName(candidates, allowMissingColumns=True)
    furthest_stages = get_latest_per_key(
        stages, ["film_id", "strategy"], ["has_document", *FETCH_ORDER]
    )
    strategies = listings.sparkSession.range(1).select(
        explode(lit(list(STRATEGIES))).alias("strategy")
    )
    return (
        furthest_stages.unionByName(strategies, allowMissingColumns=True)
        .groupBy("strategy")
        .agg(
            count("film_id").alias("candidates"),
            count("fetch_id").alias("requested"),
            count_if("has_document").alias("with_document"),
            count_if(has_financials()).alias("kept"),
            count_if(has_financials() & is_flop()).alias("flops"),
        )
    )


def get_pending_fetches(
    listings: DataFrame, fetches: DataFrame, films: DataFrame
) -> DataFrame:
    """Return listed, uncollected films with attempts remaining and no HTTP response. Only timeouts are retried."""
    request_stats = (
        fetches.select(
            col("film_id").alias("id"), "fetch_id", "fetched_at", "http_status"
        )
        .distinct()
        .groupBy("id")
        .agg(
            count("*").alias("attempts"),
            count("http_status").alias("answers"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
    return (
        listings.select("id")
        .distinct()
        .join(films.select("id"), "id", "left_anti")
        .join(request_stats, "id", "left")
        .filter((or_default("answers") == 0) & (or_default("attempts") < MAX_ATTEMPTS))
        .select(
            "id",
            or_default("attempts").cast("int").alias("attempts"),
            "last_attempt_at",
        )
    )
