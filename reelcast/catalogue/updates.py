"""Process full-row film updates and incrementally recompute the affected track records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from reelcast.features.history import (
    ROLE_COLUMNS,
    mean_prior_revenue,
    track_record,
    compute_track_records,
)
from reelcast.films import filter_usable_films
from reelcast.functions.columns import matches_struct
from reelcast.functions.text import is_non_empty
from reelcast.operators.joins import filter_by_keys
from reelcast.operators.ranking import get_latest_per_key
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.workspace import materialize

# A film's versions are ordered by these columns, which are null for its initial version.
UPDATE_ORDER = ("collected_at", "update_id")

# The film columns that track records are computed from.
HISTORY_INPUTS = ("id", "release_date", "revenue", *ROLE_COLUMNS.values())

_TOTAL_COLUMNS_BY_ROLE = {
    role: (f"{role}_prior_films", f"{role}_prior_revenue") for role in ROLE_COLUMNS
}


def to_initial_versions(films: DataFrame) -> DataFrame:
    """Convert films to the update schema, with null version columns so any real update supersedes them."""
    return films.withColumns(
        {
            "collected_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
        }
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each updated film."""
    return get_latest_per_key(updates, ["id"], UPDATE_ORDER)


def build_history_table(films: DataFrame) -> DataFrame:
    """Return one row per usable film with exact track record totals for both roles and their input columns."""
    films = filter_usable_films(films).select(*HISTORY_INPUTS)
    return films.join(compute_track_records(films), "id")


def compute_history_changes(
    history: KeyedTable, latest_updates: DataFrame
) -> DataFrame:
    """Return the history table changes needed to apply ``latest_updates``.

    ``change`` is 'added', 'removed' or 'changed', or null if only the film's own input columns differ.
    Track records are recomputed only for people credited in the old or new version of an updated film.
    """
    new_versions = filter_usable_films(latest_updates).select(*HISTORY_INPUTS)
    old_versions = materialize(
        history.lookup(latest_updates).select(*HISTORY_INPUTS), "replaced-films"
    )
    existing = history.read().select(*HISTORY_INPUTS)

    affected = latest_updates.select("id", lit(True).alias("is_updated"))
    affected = affected.join(
        new_versions.select("id", struct("*").alias("new")), "id", "left"
    )
    for role, column in ROLE_COLUMNS.items():
        names = (
            old_versions.unionByName(new_versions)
            .select(column)
            .filter(is_non_empty(col(column)))
            .distinct()
        )
        unchanged = filter_by_keys(existing, names, spread_by=["id"]).join(
            latest_updates.select("id"), "id", "left_anti"
        )
        affected_films = materialize(
            unchanged.unionByName(new_versions), "affected-films"
        )
        affected = affected.join(track_record(affected_films, role), "id", "full")
    affected = materialize(affected, "affected-records")

    stored_rows = history.lookup(affected).select("id", struct("*").alias("old"))
    return _detect_changed_rows(affected.join(stored_rows, "id", "left"))


def _detect_changed_rows(films: DataFrame) -> DataFrame:
    """Merge each affected film with its ``old`` row and return only the rows that differ."""
    old = col("old")
    input_columns = [name for name in HISTORY_INPUTS if name != "id"]
    total_columns = [
        name for names in _TOTAL_COLUMNS_BY_ROLE.values() for name in names
    ]
    is_deleted = col("is_updated").isNotNull() & col("new").isNull()
    films = films.withColumns(
        {
            name: when(col("is_updated"), col("new")[name]).otherwise(old[name])
            for name in input_columns
        }
        | {name: when(~is_deleted, coalesce(name, old[name])) for name in total_columns}
    )
    change_type = (
        when(is_deleted, when(old.isNotNull(), "removed"))
        .when(old.isNull(), "added")
        .when(~matches_struct(old, total_columns), "changed")
    )
    return (
        films.withColumn("change", change_type)
        .filter(
            col("change").isNotNull()
            | (~is_deleted & ~matches_struct(old, input_columns))
        )
        .select(*HISTORY_INPUTS, *total_columns, "change")
    )


def is_removed() -> Column:
    """Return a predicate for removed films in :func:`compute_history_changes`, the only rows with null totals."""
    return col("director_prior_films").isNull()


def build_change_report(changes: DataFrame) -> DataFrame:
    """Return films whose track records changed, with the new counts and means (null for removed films)."""
    columns = []
    for role in ROLE_COLUMNS:
        mean_revenue = when(~is_removed(), mean_prior_revenue(role))
        columns += [
            col(f"{role}_prior_films"),
            mean_revenue.alias(f"{role}_historical_avg_revenue"),
        ]
    return changes.filter(col("change").isNotNull()).select("id", "change", *columns)
