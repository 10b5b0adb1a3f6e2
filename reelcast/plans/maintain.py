"""Jobs that apply film updates to stored tables incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelcast import schemas
from reelcast.catalogue.updates import (
    HISTORY_INPUTS,
    UPDATE_ORDER,
    to_initial_versions,
    build_change_report,
    compute_history_changes,
    build_history_table,
    is_removed,
    get_latest_updates,
)
from reelcast.sources.keyed_table import KeyedTable, filter_newer_rows
from reelcast.sources.outputs import read_current_films
from reelcast.sources.tables import publish
from reelcast.sources.versions import get_current_version, new_version


def upsert(films: DataFrame, updates: DataFrame, table_path: str) -> DataFrame:
    """Upsert updates into the stored film table and return its current films.

    The table is initialized from ``films`` if it does not exist. Updates may be duplicated or out of order.
    """
    updates = schemas.enforce_schema(updates, schemas.FILM_UPDATE, "film updates")
    table = KeyedTable(films.sparkSession, table_path, ["id"])
    if not table.exists():
        table.replace(
            to_initial_versions(schemas.enforce_schema(films, schemas.FILM, "films"))
        )
    table.merge_newer(updates, UPDATE_ORDER)
    return read_current_films(films.sparkSession, table_path).select(
        *schemas.FILM.names, "update_id"
    )


def refresh_history(films: DataFrame, updates: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally refresh the ``history`` table, initializing it from ``films`` if it does not exist.

    Publishes and returns the ``changes`` to history features. Updates may be duplicated or out of
    order; the table always matches a full rebuild from the latest updates.

    Changes are staged as a write-ahead batch before being applied. If a pending batch exists, it is
    applied first, and its report is returned unless ``updates`` contains anything newer.
    """
    spark = films.sparkSession
    updates = schemas.enforce_schema(updates, schemas.FILM_UPDATE, "film updates")
    history = KeyedTable(spark, f"{output_dir}/history", ["id"])
    if not history.exists():
        history.replace(build_history_table(films))
    applied_updates = KeyedTable(
        spark, f"{output_dir}/applied_updates", ["id"]
    ).created(updates.select("id", *UPDATE_ORDER).schema)

    batches_root = f"{output_dir}/batches"

    def apply_pending_batch() -> DataFrame | None:
        batch = get_current_version(spark, batches_root)
        if batch is None or applied_updates.has_batch(batch.number):
            return None
        changes = spark.read.parquet(f"{batch.folder}/changes")
        report = publish(build_change_report(changes), f"{output_dir}/changes")
        if not history.has_batch(batch.number):
            history.merge(
                changes.drop("change"), delete_if=is_removed(), batch_id=batch.number
            )
        applied_updates.merge(
            spark.read.parquet(f"{batch.folder}/updates"), batch_id=batch.number
        )
        return report

    resumed_report = apply_pending_batch()
    latest_updates = get_latest_updates(
        updates.select(*HISTORY_INPUTS, "budget", *UPDATE_ORDER)
    )
    latest_updates = filter_newer_rows(
        latest_updates, applied_updates.lookup(latest_updates), ["id"], UPDATE_ORDER
    )
    if resumed_report is not None and latest_updates.isEmpty():
        return resumed_report
    with new_version(spark, batches_root) as batch_dir:
        latest_updates.write.parquet(f"{batch_dir}/updates")
        compute_history_changes(
            history, spark.read.parquet(f"{batch_dir}/updates")
        ).write.parquet(f"{batch_dir}/changes")
    return apply_pending_batch()
