"""Feature engineering for planned films. All functions expect one row per scenario.

A scenario has fewer fields than a film document, so people are looked up in the catalogue, themes are
inferred from genres, and the remaining features are imputed with typical values. String matching is
case-sensitive.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    log1p,
    posexplode,
    struct,
    when,
)

from reelcast.catalogue.people import ACTOR, DIRECTOR
from reelcast.features.content import GENRE_COLUMNS, rating_flags
from reelcast.features.marketing import marketing_features
from reelcast.features.money import budget_features
from reelcast.features.tables import FEATURES
from reelcast.features.talent import crew_features, star_power_features
from reelcast.features.timing import calendar_features
from reelcast.films import ACTOR_SLOTS
from reelcast.functions.columns import NamedColumns, flag, alias_columns, or_default
from reelcast.functions.lists import any_entry_contains, count_entries, has_entry
from reelcast.functions.text import contains_any, word_count
from reelcast.operators.joins import lookup

# Placeholder values that the planning form submits when no person is selected.
UNKNOWN_DIRECTOR = "(Unknown Director)"
UNKNOWN_ACTOR = "(Unknown)"
NOT_SELECTED = "(Select)"

# Default popularity for a person without credits, and for an unfilled role.
DEFAULT_POPULARITY = 2.0
UNFILLED_ROLE_POPULARITY = {DIRECTOR: 1.0, ACTOR: 0.0}

# Features taken from optional form fields: feature name -> (source column, default).
OPTIONS = {
    "num_trailers": ("num_trailers", 2),
    "days_trailer_before_release": ("marketing_lead_days", 90),
    "social_media_presence": ("social_media", 1),
    "num_translations": ("international_reach", 20),
    "num_release_countries": ("release_countries", 15),
    "composer_popularity": ("composer_popularity", 3.0),
}

# Typical values used to impute features that a scenario does not provide.
ASSUMED_FEATURES = {
    "num_keywords": 3,
    "movies_same_month": 15,
    "blockbusters_same_month": 3,
    "num_teasers": 1,
    "has_teaser": 1,
    "has_tagline": 1,
    "tagline_length": 40,
    "overview_length": 150,
    "num_production_countries": 1,
    "is_us_production": 1,
    "num_spoken_languages": 1,
    "is_english": 1,
    "num_writers": 2,
    "num_producers": 3,
    "num_exec_producers": 2,
    "writer_popularity": 3.0,
    "producer_popularity": 3.0,
    "cinematographer_popularity": 3.0,
    "total_crew_popularity": 15.0,
    "production_team_size": 7,
}
ASSUMED_CAST_SIZE = 5

# Studio name substrings that identify major studios and each of three studio groups.
STUDIO_KEYWORDS = {
    "has_major_studio": (
        "Warner Bros",
        "Universal",
        "Disney",
        "Paramount",
        "Sony",
        "Marvel",
        "Pixar",
        "Lucasfilm",
        "20th Century",
    ),
    "is_disney": ("Disney", "Pixar", "Marvel", "Lucasfilm"),
    "is_warner": ("Warner",),
    "is_universal": ("Universal",),
}

# Substrings of a working title that suggest a sequel.
SEQUEL_KEYWORDS = ("2", "3", "II", "Returns", "Part", "Chapter")

PLAN_FEATURES = (
    "budget",
    "log_budget",
    "is_low_budget",
    "is_mid_budget",
    "is_blockbuster_budget",
    "runtime",
    "is_franchise",
    "release_year",
    "release_month",
    "release_dayofweek",
    "release_quarter",
    "is_weekend_release",
    "is_summer_release",
    "is_holiday_release",
    "days_since_2000",
    "cert_g",
    "cert_pg",
    "cert_pg13",
    "cert_r",
    "is_family_friendly_cert",
    "is_r_rated",
    "num_trailers",
    "num_videos",
    "has_trailer",
    "has_multiple_trailers",
    "days_trailer_before_release",
    "early_marketing",
    "late_marketing",
    "social_media_presence",
    "has_strong_social",
    "num_translations",
    "log_translations",
    "high_international_reach",
    "num_release_countries",
    "wide_release",
    "composer_popularity",
    "has_popular_composer",
)
TALENT_FEATURES = (
    "num_cast",
    "director_popularity",
    "actor_1_popularity",
    "actor_2_popularity",
    "actor_3_popularity",
    "avg_actor_popularity",
    "max_actor_popularity",
    "total_star_power",
    "has_popular_director",
    "has_popular_lead",
    "director_historical_avg_log_revenue",
    "director_prior_films",
    "is_director_debut",
    "lead_actor_historical_avg_log_revenue",
    "lead_actor_prior_films",
)


def with_plan_features(scenarios: DataFrame) -> DataFrame:
    """Add ``PLAN_FEATURES``: fill unset options with defaults, then apply the same logic as for released films."""
    filled_df = scenarios.withColumns(
        {feature: or_default(*option) for feature, option in OPTIONS.items()}
    )
    derived_features = {
        **budget_features(),
        **calendar_features(),
        **rating_flags(col("certification")),
        **marketing_features(OPTIONS),
        "num_videos": col("num_trailers") + 1,
        "has_popular_composer": crew_features(OPTIONS)["has_popular_composer"],
    }
    # Form input can contain negative values, for which the logarithm is undefined.
    log_features = {
        name: or_default(derived_features[name])
        for name in ("log_budget", "log_translations")
    }
    return filled_df.withColumns(derived_features | log_features)


def content_features() -> NamedColumns:
    """Return column expressions for the genre, theme, studio and title features."""
    genres = col("genres")
    studios = col("studios")
    title = col("title")
    is_genre = {genre: has_entry(genres, genre) for genre in GENRE_COLUMNS.values()}
    is_franchise = col("is_franchise") != 0
    studio_flags = {
        name: flag(any_entry_contains(studios, keywords))
        for name, keywords in STUDIO_KEYWORDS.items()
    }
    has_major_studio = studio_flags.pop("has_major_studio")
    return {
        "num_genres": greatest(count_entries(genres), lit(1)),
        "num_production_companies": count_entries(studios),
        "has_major_studio": has_major_studio,
        "has_homepage": has_major_studio,
        **studio_flags,
        "title_length": length(title),
        "title_word_count": word_count(title),
        "title_suggests_sequel": flag(contains_any(title, SEQUEL_KEYWORDS)),
        **{name: flag(is_genre[genre]) for name, genre in GENRE_COLUMNS.items()},
        "keyword_superhero": flag(is_genre["Action"] & is_franchise),
        "keyword_sequel_keyword": flag(is_franchise),
        "keyword_family_friendly": flag(is_genre["Family"] | is_genre["Animation"]),
        "keyword_action_heavy": flag(is_genre["Action"]),
        "keyword_romance": flag(is_genre["Romance"]),
        "keyword_scifi": flag(is_genre["Science Fiction"]),
        "keyword_horror_keyword": flag(is_genre["Horror"]),
    }


def with_talent_features(
    scenarios: DataFrame, profiles: DataFrame, key: Sequence[str] = ("scenario_id",)
) -> DataFrame:
    """Add ``TALENT_FEATURES`` using the profiles from :func:`reelcast.catalogue.people.build_profiles`."""
    actors = F.filter(
        "actors", lambda name: ~name.isin("", NOT_SELECTED, UNKNOWN_ACTOR)
    )
    director = when(
        ~col("director").isin("", NOT_SELECTED, UNKNOWN_DIRECTOR), col("director")
    )
    # Slot 0 is the director. Placeholders are filtered out, so the remaining actors shift to earlier slots.
    team = array(director, *(get(actors, slot - 1) for slot in ACTOR_SLOTS))
    people = (
        scenarios.select(*key, posexplode(team).alias("slot", "name"))
        .filter(col("name").isNotNull() | (col("slot") == 0))
        .withColumn("role", when(col("slot") == 0, DIRECTOR).otherwise(ACTOR))
    )

    def get_slot_value(slot: int, value: Column, default: float = 0) -> Column:
        return or_default(F.max(when(col("slot") == slot, value)), default)

    popularity = when(
        col("name").isNotNull(), or_default("avg_popularity", DEFAULT_POPULARITY)
    )
    log_revenue = log1p(greatest("avg_revenue", lit(0)))
    agg_exprs = {
        "director_popularity": get_slot_value(
            0, popularity, UNFILLED_ROLE_POPULARITY[DIRECTOR]
        ),
        **{
            f"actor_{slot}_popularity": get_slot_value(
                slot, popularity, UNFILLED_ROLE_POPULARITY[ACTOR]
            )
            for slot in ACTOR_SLOTS
        },
        "director_historical_avg_log_revenue": get_slot_value(0, log_revenue),
        "director_prior_films": get_slot_value(0, col("credits")),
        "lead_actor_historical_avg_log_revenue": get_slot_value(1, log_revenue),
        "lead_actor_prior_films": get_slot_value(1, col("lead_credits")),
    }
    talent_df = (
        lookup(people, profiles, ["role", "name"], spread_by=key)
        .groupBy(*key)
        .agg(*alias_columns(agg_exprs))
    )
    return scenarios.join(talent_df, list(key)).withColumns(
        {
            "num_cast": ASSUMED_CAST_SIZE * flag(count_entries(col("actors")) > 0),
            **star_power_features(),
            "is_director_debut": flag(col("director_prior_films") == 0),
        }
    )


def with_all_features(
    scenarios: DataFrame, profiles: DataFrame, key: Sequence[str] = ("scenario_id",)
) -> DataFrame:
    """Add all features available for a scenario. ``key`` must uniquely identify a row."""
    assumed_features = {name: lit(value) for name, value in ASSUMED_FEATURES.items()}
    return with_plan_features(
        with_talent_features(scenarios, profiles, key)
    ).withColumns(content_features() | assumed_features)


def _build_alignment_sql(features: Iterable[str]) -> list[str]:
    available_features = {*FEATURES, *PLAN_FEATURES}
    return [
        f"coalesce({name}, 0)" if name in available_features else "0"
        for name in features
    ]


def align_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and a model's ``features``, filling null or unavailable features with 0."""
    passthrough_cols = [name for name in keep if name not in features]
    return df.selectExpr(
        *passthrough_cols,
        *(
            f"{sql} AS `{name}`"
            for sql, name in zip(_build_alignment_sql(features), features)
        ),
    )


def build_vectors_by_version(df: DataFrame, model_columns: DataFrame) -> DataFrame:
    """Build a ``features`` array for each scenario and model version, in that version's column order.

    The column lists are model metadata, so they are collected and inlined in the query plan to avoid a join.
    """
    columns = sorted(
        model_columns.select(
            "model_version", "ordinal", "column_id", "feature"
        ).collect()
    )
    vectors = []
    for version, rows in groupby(columns, lambda row: row.model_version):
        values_sql = ", ".join(
            f"double({sql})"
            for sql in _build_alignment_sql(row.feature for row in rows)
        )
        vectors.append(struct(lit(version), expr(f"array({values_sql})")))
    typed_vectors = array(*vectors).cast(
        "array<struct<model_version: string, features: array<double>>>"
    )
    return df.select("scenario_id", inline(typed_vectors))
