"""Track changes to film documents across fetches to identify fields that are safe to use as features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    max_by,
    min_by,
    struct,
)

from reelcast.functions.columns import alias_columns, or_default
from reelcast.functions.dates import parse_strict_date, utc_day
from reelcast.functions.lists import count_entries
from reelcast.operators.ranking import get_latest_per_key
from reelcast.operators.running import with_lag
from reelcast.sources.documents import FETCH_ORDER, get_valid_documents
from reelcast.sources.workspace import materialize


def get_latest_before_release(fetches: DataFrame) -> DataFrame:
    """Return each film's last snapshot before release day, using the release date from its latest document."""
    videos = col("document.videos.results")
    snapshot_columns = {
        "budget": or_default("document.budget"),
        "num_trailers": count_entries(videos, lambda video: video["type"] == "Trailer"),
        "num_teasers": count_entries(videos, lambda video: video["type"] == "Teaser"),
        "num_release_countries": count_entries(col("document.release_dates.results")),
        "num_translations": count_entries(col("document.translations.translations")),
    }
    documents = get_valid_documents(
        fetches, ["release_date", "budget", "videos", "release_dates", "translations"]
    )
    documents = documents.select(
        "id",
        *FETCH_ORDER,
        utc_day(col("fetched_at")).alias("fetch_day"),
        parse_strict_date(col("document.release_date")).alias("release_date"),
        *alias_columns(snapshot_columns),
    )
    # Only the last document of a day can be selected, so deduplicate to one row per film and day.
    daily_snapshots = get_latest_per_key(documents, ["id", "fetch_day"], FETCH_ORDER)
    newest_first = Window.partitionBy("id").orderBy(desc("fetch_day"))
    daily_snapshots = daily_snapshots.withColumn(
        "release_date", first("release_date").over(newest_first)
    )
    snapshots = get_latest_per_key(
        daily_snapshots.filter(col("fetch_day") < col("release_date")),
        ["id"],
        ["fetch_day"],
    )
    return snapshots.select("id", "release_date", "fetch_id", *snapshot_columns)


def compute_growth_between_fetches(fetches: DataFrame) -> DataFrame:
    """Compute first-to-last growth in revenue, votes, videos and translations for films with multiple documents."""
    metrics = {
        "revenue": or_default("document.revenue"),
        "vote": or_default("document.vote_count"),
        "video": count_entries(col("document.videos.results")),
        "translation": count_entries(col("document.translations.translations")),
    }
    documents = get_valid_documents(
        fetches, ["revenue", "vote_count", "videos", "translations"]
    )
    documents = materialize(
        documents.select("id", *FETCH_ORDER, *alias_columns(metrics)).distinct(),
        "documents",
    )
    documents = with_lag(
        documents, {"revenue_before": col("revenue")}, group=["id"], order=FETCH_ORDER
    )

    sort_key = struct(*FETCH_ORDER)
    growth = {
        f"{name}_growth": max_by(name, sort_key) - min_by(name, sort_key)
        for name in metrics
    }
    return (
        documents.groupBy("id")
        .agg(
            count("*").alias("documents"),
            count_if(col("revenue") != col("revenue_before")).alias("revenue_changes"),
            *alias_columns(growth),
        )
        .filter(col("documents") >= 2)
    )
