"""Historical revenue features for directors and actors, using only prior films to avoid target leakage.

Inputs are usable films (see :func:`reelcast.films.filter_usable_films`). People are matched by
exact name. Skewed names and release dates are distributed across multiple tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, log1p, posexplode, when

from reelcast.films import ACTOR_SLOTS
from reelcast.functions.columns import (
    NamedColumns,
    flag,
    safe_mean,
    or_default,
    to_decimal,
)
from reelcast.functions.text import is_non_empty
from reelcast.operators.running import with_prior_sums
from reelcast.operators.tasks import run_concurrently
from reelcast.sources.workspace import materialize

# Maps each role with a track record to the column containing the person's name.
ROLE_COLUMNS = {"director": "director_name", "lead_actor": "actor_1_name"}


def _with_prior_credit_totals(
    credits: DataFrame, condition: Column, tiebreak: list[str], *, strict: bool
) -> DataFrame:
    sums = {
        "prior_films": flag(condition),
        "prior_revenue": to_decimal(when(condition, col("revenue"))),
    }
    return with_prior_sums(
        credits,
        sums,
        group=["name"],
        order=["release_date"],
        tiebreak=tiebreak,
        strict=strict,
    )


def track_record(films: DataFrame, role: str, *, strict: bool = False) -> DataFrame:
    """Compute ``<role>_prior_films`` and total ``<role>_prior_revenue`` per film ``id`` for the person in ``role``.

    Same-day releases are ordered by id, or excluded when ``strict`` is set.
    """
    credits = films.select(
        "id",
        or_default(ROLE_COLUMNS[role], "").alias("name"),
        "release_date",
        "revenue",
    )
    return _with_prior_credit_totals(
        credits, is_non_empty(col("name")), ["id"], strict=strict
    ).select(
        "id",
        col("prior_films").alias(f"{role}_prior_films"),
        col("prior_revenue").alias(f"{role}_prior_revenue"),
    )


def compute_track_records(films: DataFrame, *, strict: bool = False) -> DataFrame:
    """Compute director and lead actor track records, materializing the input columns once for all passes."""
    films = materialize(
        films.select("id", "release_date", "revenue", *ROLE_COLUMNS.values()), "credits"
    )
    role_tasks = [
        partial(track_record, films, role, strict=strict) for role in ROLE_COLUMNS
    ]
    directors, lead_actors = run_concurrently(films.sparkSession, role_tasks)
    return directors.join(lead_actors, "id")


def mean_prior_revenue(role: str) -> Column:
    """Return the mean revenue of prior films for the person in ``role``, or 0 if there are none."""
    return or_default(
        safe_mean(col(f"{role}_prior_revenue"), col(f"{role}_prior_films"))
    )


def _history_features(role: str) -> NamedColumns:
    mean_revenue = mean_prior_revenue(role)
    return {
        f"{role}_historical_avg_revenue": mean_revenue,
        f"{role}_historical_avg_log_revenue": log1p(mean_revenue),
        f"{role}_prior_films": col(f"{role}_prior_films"),
    }


def director_features() -> NamedColumns:
    """Derive the director's prior film count, mean revenue and debut flag from the track record columns."""
    return {
        **_history_features("director"),
        "is_director_debut": flag(col("director_prior_films") == 0),
    }


def lead_actor_features() -> NamedColumns:
    """Derive the count and mean revenue of the lead actor's prior lead roles from the track record columns."""
    return _history_features("lead_actor")


def build_point_in_time_features(films: DataFrame) -> DataFrame:
    """Build both track records from strictly earlier dates, since same-day revenue is not yet known."""
    return compute_track_records(films, strict=True).select(
        "id",
        "director_prior_films",
        mean_prior_revenue("director").alias("director_prior_avg_revenue"),
        col("lead_actor_prior_films").alias("lead_prior_films"),
        mean_prior_revenue("lead_actor").alias("lead_prior_avg_revenue"),
    )


def build_billed_cast_features(films: DataFrame) -> DataFrame:
    """Compute the actor's prior film count and mean revenue for each film and non-empty billing slot.

    Includes credits in any slot on strictly earlier dates. Multiple roles in one film count once.
    """
    names = array(*(f"actor_{slot}_name" for slot in ACTOR_SLOTS))
    credits = (
        films.select(
            "id",
            "release_date",
            "revenue",
            names.alias("names"),
            posexplode(names).alias("slot", "name"),
        )
        .filter(is_non_empty(col("name")))
        .withColumn("slot", col("slot") + 1)
        .withColumn(
            "is_first_slot", array_position("names", col("name")) == col("slot")
        )
    )
    mean_revenue = or_default(safe_mean(col("prior_revenue"), col("prior_films")))
    return _with_prior_credit_totals(
        credits, col("is_first_slot"), ["id", "slot"], strict=True
    ).select(
        "id", "slot", "name", "prior_films", mean_revenue.alias("prior_avg_revenue")
    )
