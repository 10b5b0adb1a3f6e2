"""Competition features for a film's release window.

All functions take usable films (see :func:`reelcast.films.filter_usable_films`). Monthly and daily
aggregates are broadcast-joined back to the films. Four-digit years bound the size of the aggregates,
and film rows are never shuffled, even when release dates are heavily skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    trunc,
)

from reelcast.films import is_blockbuster
from reelcast.functions.columns import flag, alias_columns

COMPETITION_WINDOW_DAYS = 14


def month_start() -> Column:
    """Return the first day of the release month."""
    return trunc("release_date", "month")


def with_month_competition(films: DataFrame) -> DataFrame:
    """Add release and blockbuster counts for each film's calendar month, including the film itself."""
    films = films.withColumn("_month", month_start())
    monthly_counts = films.groupBy("_month").agg(
        count("*").alias("movies_same_month"),
        count_if(is_blockbuster()).alias("blockbusters_same_month"),
    )
    return films.join(broadcast(monthly_counts), "_month").drop("_month")


def aggregate_competing_releases(
    films: DataFrame, days: int = COMPETITION_WINDOW_DAYS
) -> DataFrame:
    """Count other films released at most ``days`` days before or after each film and sum their budgets."""
    metrics = {
        "rivals": lit(1),
        "blockbuster_rivals": flag(is_blockbuster()),
        "rival_budget": col("budget"),
    }
    daily_totals = films.groupBy("release_date").agg(
        *alias_columns({name: F.sum(expr) for name, expr in metrics.items()})
    )
    window_dates = sequence(
        date_sub("release_date", days), date_add("release_date", days)
    )
    window_totals = (
        daily_totals.withColumn("release_date", explode(window_dates))
        .groupBy("release_date")
        .agg(*alias_columns({name: F.sum(name) for name in metrics}))
    )
    competitor_totals = {name: col(name) - expr for name, expr in metrics.items()}
    return films.join(broadcast(window_totals), "release_date").select(
        "id", *alias_columns(competitor_totals)
    )
