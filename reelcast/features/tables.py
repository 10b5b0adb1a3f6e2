"""Build the feature table (all derived columns) and the model table (model inputs and target)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelcast import schemas
from reelcast.features import (
    competition,
    content,
    history,
    marketing,
    money,
    talent,
    timing,
)
from reelcast.films import filter_usable_films

TARGET = "log_revenue"

# The model inputs, in order. All are known before a film is released.
FEATURES = (
    "budget",
    "log_budget",
    "is_low_budget",
    "is_mid_budget",
    "is_blockbuster_budget",
    "runtime",
    "num_genres",
    "num_production_companies",
    "num_cast",
    "num_keywords",
    "is_franchise",
    "release_year",
    "release_month",
    "release_dayofweek",
    "release_quarter",
    "is_weekend_release",
    "is_summer_release",
    "is_holiday_release",
    "days_since_2000",
    "director_popularity",
    "actor_1_popularity",
    "actor_2_popularity",
    "actor_3_popularity",
    "avg_actor_popularity",
    "max_actor_popularity",
    "total_star_power",
    "has_popular_director",
    "has_popular_lead",
    *content.STUDIO_NAMES,
    "director_historical_avg_log_revenue",
    "director_prior_films",
    "is_director_debut",
    "lead_actor_historical_avg_log_revenue",
    "lead_actor_prior_films",
    "movies_same_month",
    "blockbusters_same_month",
    "title_length",
    "title_word_count",
    "title_suggests_sequel",
    "cert_g",
    "cert_pg",
    "cert_pg13",
    "cert_r",
    "is_family_friendly_cert",
    "is_r_rated",
    "num_trailers",
    "num_teasers",
    "has_trailer",
    "has_multiple_trailers",
    "has_teaser",
    "days_trailer_before_release",
    "early_marketing",
    "late_marketing",
    "social_media_presence",
    "has_strong_social",
    "has_tagline",
    "tagline_length",
    "has_homepage",
    "overview_length",
    "num_release_countries",
    "wide_release",
    "num_production_countries",
    "is_us_production",
    "num_spoken_languages",
    "is_english",
    "num_writers",
    "num_producers",
    "num_exec_producers",
    "writer_popularity",
    "producer_popularity",
    "composer_popularity",
    "cinematographer_popularity",
    "total_crew_popularity",
    "has_popular_composer",
    "production_team_size",
    *content.GENRE_COLUMNS,
    *content.THEME_KEYWORDS,
)

# Columns that keep growing after release and would cause target leakage.
AFTER_RELEASE_COLUMNS = (
    "vote_average",
    "vote_count",
    "popularity",
    "num_translations",
    "num_videos",
)

_NUMERIC_TYPES = ("int", "bigint", "double")


def build_feature_table(films: DataFrame) -> DataFrame:
    """Return usable films with all raw and derived columns. Missing values stay null.

    Track records are computed on a narrow projection, so the wide rows are shuffled only once, by id.
    """
    films = filter_usable_films(films)
    derived_columns = {
        **timing.calendar_features(),
        **content.genre_features(),
        **talent.star_power_features(),
        **money.budget_features(),
        **content.studio_features(),
        **history.director_features(),
        **history.lead_actor_features(),
        **content.theme_features(),
        **content.title_features(),
        **content.certification_features(),
        **marketing.marketing_features(films.columns),
        **talent.crew_features(films.columns),
        **money.outcome_columns(),
    }
    # Use a sort-merge join: track records grow with the catalogue, so they must not be broadcast.
    joined = competition.with_month_competition(films).join(
        history.compute_track_records(films).hint("merge"), "id"
    )
    return joined.withColumns(derived_columns).drop(
        *(f"{role}_prior_revenue" for role in history.ROLE_COLUMNS)
    )


def model_table(feature_table: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``id``, the available features (nulls filled with 0), the target and the ``keep`` columns."""
    available_columns = set(feature_table.columns)
    feature_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in FEATURES
        if name in available_columns
    )
    return feature_table.selectExpr("id", *feature_exprs, TARGET, *keep)


def get_feature_columns(df: DataFrame) -> tuple[str, ...]:
    """Return a model table's feature names in column order. Raise SchemaError if its schema is invalid."""
    schemas.enforce_schema(
        df,
        schemas.struct_type(id=schemas.LONG, **{TARGET: schemas.DOUBLE}),
        "model table",
    )
    feature_types = {
        name: dtype for name, dtype in df.dtypes if name not in ("id", TARGET)
    }
    non_numeric_columns = [
        name for name, dtype in feature_types.items() if dtype not in _NUMERIC_TYPES
    ]
    if non_numeric_columns or not feature_types:
        raise schemas.SchemaError(
            f"model table: needs features that are all numeric, unlike {non_numeric_columns}"
        )
    return tuple(feature_types)
