"""Features from the popularity and size of a film's cast and crew."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.functions import col, greatest, try_divide

from reelcast.films import ACTOR_SLOTS
from reelcast.functions.columns import NamedColumns, flag, or_default, row_sum

# Thresholds above which a star (director or lead actor) or a composer is flagged as popular.
STAR_POPULARITY = 20
COMPOSER_POPULARITY = 10

_CREW_POPULARITY_COLUMNS = (
    "writer_popularity",
    "producer_popularity",
    "composer_popularity",
    "cinematographer_popularity",
)
_TEAM_COUNT_COLUMNS = ("num_writers", "num_producers", "num_exec_producers")


def star_power_features() -> NamedColumns:
    """Return actor and director popularity features.

    The actor mean and maximum ignore nulls. The total includes the director and is null if any input is null.
    """
    director = col("director_popularity")
    actors = [col(f"actor_{slot}_popularity") for slot in ACTOR_SLOTS]
    non_null_count = row_sum(flag(actor.isNotNull()) for actor in actors)
    return {
        "avg_actor_popularity": try_divide(
            row_sum(or_default(actor) for actor in actors), non_null_count
        ),
        "max_actor_popularity": greatest(*actors),
        "total_star_power": row_sum([director, *actors]),
        "has_popular_director": flag(director > STAR_POPULARITY),
        "has_popular_lead": flag(actors[0] > STAR_POPULARITY),
    }


def crew_features(available_columns: Collection[str]) -> NamedColumns:
    """Return crew popularity and team size features, using only inputs in ``available_columns``."""

    def build_sum_feature(name: str, source_columns: tuple[str, ...]) -> NamedColumns:
        values = [
            or_default(column)
            for column in source_columns
            if column in available_columns
        ]
        return {name: row_sum(values)} if values else {}

    features = build_sum_feature("total_crew_popularity", _CREW_POPULARITY_COLUMNS)
    if "composer_popularity" in available_columns:
        features["has_popular_composer"] = flag(
            col("composer_popularity") > COMPOSER_POPULARITY
        )
    return features | build_sum_feature("production_team_size", _TEAM_COUNT_COLUMNS)
