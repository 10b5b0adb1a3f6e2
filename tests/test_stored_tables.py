"""Tests for versioned outputs, keyed tables and the jobs that merge film updates into them."""

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from reelcast import schemas
from reelcast.catalogue.updates import build_history_table
from reelcast.plans import maintain
from reelcast.sources import files
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.outputs import read_films, read_output
from reelcast.sources.tables import publish, read_table, create_small_dataframe
from reelcast.sources.workspace import materialize, scratch_scope
from tests.builders import make_film, make_dataframe, update
from tests.comparing import assert_same_rows


def inject_failure(df):
    """Add a filter that raises an error on evaluation to simulate an interrupted job."""
    return df.filter(raise_error(concat(lit("stopped at "), col("id"))).isNull())


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(inject_failure(spark.range(9)), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3
    publish(spark.range(5), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 5


def test_interrupted_file_move_causes_no_data_loss(spark, tmp_path, monkeypatch):
    def move_then_fail(*args, move=files.move):
        move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_then_fail)
        publish(spark.range(40), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 40
    publish(spark.range(5), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_cleanup_removes_only_stale_versions_from_current_application(spark, tmp_path):
    publish(spark.range(1), f"{tmp_path}/elsewhere")
    table_path = shutil.copytree(tmp_path / "elsewhere", tmp_path / "table")
    for size in range(2, 6):
        publish(spark.range(size), str(table_path))
    assert sorted(
        int(version_dir.name[1:])
        for version_dir in (table_path / "_versions").iterdir()
    ) == [1, 4, 5]
    assert spark.read.parquet(str(table_path)).count() == 5


def test_uncommitted_output_is_not_readable(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/_versions/v00000001")
    with pytest.raises(FileNotFoundError, match="unfinished"):
        read_table(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "example").inputFiles()
    )


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        materialize(outer_df, "inside")
        assert list(checkpoint_dir.glob("inside-*"))
    assert not list(checkpoint_dir.glob("inside-*")) and outer_df.count() == 3


@pytest.mark.parametrize("size", [0, 20_000])
def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path, size):
    rng, expected = random.Random(1), {key: -key for key in range(size)}
    schema = schemas.struct_type(id=schemas.LONG, value=schemas.LONG)
    table = KeyedTable(spark, str(tmp_path), ["id"], max_change_sets=3)
    table.replace(create_small_dataframe(spark, expected.items(), schema))
    for batch_id in range(7):
        changes = {
            key: rng.choice([None, batch_id]) for key in rng.sample(range(12), 6)
        }
        assert not table.has_batch(batch_id)
        table.merge(
            create_small_dataframe(spark, changes.items(), schema),
            delete_if=col("value").isNull(),
            batch_id=batch_id,
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert table.has_batch(batch_id)
    reads_initial_snapshot = any(
        "v00000001" in path for path in table.read().inputFiles()
    )
    assert reads_initial_snapshot == (size > 0)


def test_snapshot_is_not_shuffled_and_lookups_prune_buckets(
    spark, tmp_path, capsys, no_automatic_broadcast
):
    table = KeyedTable(spark, f"{tmp_path}/it's a table", ["id"])
    table.replace(spark.range(5000).withColumn("value", lit(0)))
    table.merge(spark.range(0, 6000, 2).withColumn("value", lit(1)))
    small_lookup_df, large_lookup_df = (
        table.lookup(spark.range(size)) for size in (3, 1000)
    )
    assert (
        sorted(small_lookup_df.collect()) == [(0, 1), (1, 0), (2, 1)]
        and large_lookup_df.count() == 1000
    )

    for df in (table.read(), large_lookup_df, small_lookup_df):
        df.explain()
        plan = capsys.readouterr().out
        plan_above_scan, snapshot_scan, _ = plan.partition(
            "FileScan parquet spark_catalog"
        )
        assert snapshot_scan and "Exchange" not in plan_above_scan
    assert re.search(
        r"spark_catalog.*PushedFilters: \[In\(id, \[0,1,2\]\).*SelectedBucketsCount: [123] out of 8",
        plan,
    )


@pytest.mark.parametrize("merges_before_stop", [0, 1])
def test_restarted_refresh_preserves_change_report(
    spark, tmp_path, monkeypatch, merges_before_stop
):
    films_df = make_dataframe(
        spark,
        [make_film(film_id, director_name="Ada") for film_id in (1, 2)],
        schemas.FILM,
    )
    updates_df = make_dataframe(
        spark, [update(7, 1, director_name="Ada", revenue=9)], schemas.FILM_UPDATE
    )
    remaining_merges = [KeyedTable.merge] * merges_before_stop
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            KeyedTable,
            "merge",
            lambda *args, **kwargs: remaining_merges.pop()(*args, **kwargs),
        )
        maintain.refresh_history(films_df, updates_df, str(tmp_path))
    for report_df in (
        maintain.refresh_history(films_df, updates_df, str(tmp_path)),
        read_table(spark, f"{tmp_path}/changes"),
    ):
        assert report_df.select(
            "id", "change", "director_historical_avg_revenue"
        ).collect() == [(2, "changed", 9)]


def test_upsert_is_idempotent_and_handles_out_of_order_updates(spark, tmp_path):
    films_df = make_dataframe(
        spark,
        [make_film(1), make_film(2), make_film(3), make_film(4, revenue=0)],
        schemas.FILM,
    )
    newer = [
        update(11, 1, hour=2, title=None),
        update(12, 2, hour=2, budget=0),
        update(14, 5, title="Tie won"),
    ]
    older = [
        update(21, 1, hour=1, title="Late"),
        update(22, 2, hour=1),
        update(13, 5, title="Tie lost"),
    ]
    expected = [(1, None, 11), (3, "Film", None), (5, "Tie won", 14)]
    for updates in (newer + newer, older, newer + older):
        stored_df = maintain.upsert(
            films_df, make_dataframe(spark, updates, schemas.FILM_UPDATE), str(tmp_path)
        )
        assert (
            sorted(stored_df.select("id", "title", "update_id").collect()) == expected
        )

    with pytest.raises(Exception, match="stopped"):
        maintain.upsert(
            films_df,
            inject_failure(make_dataframe(spark, [update(30, 6)], schemas.FILM_UPDATE)),
            str(tmp_path),
        )
    assert sorted(row.id for row in read_films(spark, str(tmp_path)).collect()) == [
        1,
        3,
        5,
    ]


def test_upsert_rejects_updates_with_invalid_schema(spark, tmp_path):
    updates_df = (
        make_dataframe(spark, [update(1, 1)], schemas.FILM_UPDATE)
        .drop("title")
        .withColumn("budget", lit("much"))
    )
    with pytest.raises(
        schemas.SchemaError,
        match="title should be string but is missing; budget should be bigint",
    ):
        maintain.upsert(
            make_dataframe(spark, [make_film(1)], schemas.FILM),
            updates_df,
            str(tmp_path),
        )


def test_incremental_history_refresh_matches_full_rebuild(spark, tmp_path):
    rng = random.Random(4)

    def generate_fields():
        return {
            "director_name": rng.choice(
                ["House", "House", None, "", f"D{rng.randrange(40)}"]
            ),
            "actor_1_name": rng.choice(
                [None, f"A{rng.randrange(60)}", f"A{rng.randrange(60)}"]
            ),
            "release_date": rng.choice(
                ["TBA", *(f"2020-01-0{day}" for day in range(1, 9))]
            ),
            "revenue": rng.choice([0, 5, 7, 11, 13]),
        }

    films_by_id = {
        film_id: make_film(film_id, **generate_fields()) for film_id in range(200)
    }
    films_df = make_dataframe(spark, list(films_by_id.values()), schemas.FILM)
    for hour in range(2):
        batch = [
            update(1000 * hour + film_id, film_id, hour, **generate_fields())
            for film_id in rng.sample(range(230), 40)
        ]
        updates_df = make_dataframe(spark, batch, schemas.FILM_UPDATE)
        assert not maintain.refresh_history(
            films_df, updates_df, str(tmp_path)
        ).isEmpty()
        films_by_id |= {row["id"]: row for row in batch}
        rebuilt_df = build_history_table(
            make_dataframe(spark, list(films_by_id.values()), schemas.FILM)
        )
        assert_same_rows(read_output(spark, f"{tmp_path}/history"), rebuilt_df)

    late_updates = [
        update(9000 + row["id"], row["id"], hour=-1, **generate_fields())
        for row in batch[:20]
    ]
    late_and_duplicate_df = make_dataframe(
        spark, late_updates + batch[20:], schemas.FILM_UPDATE
    )
    assert maintain.refresh_history(
        films_df, late_and_duplicate_df, str(tmp_path)
    ).isEmpty()
    assert_same_rows(read_output(spark, f"{tmp_path}/history"), rebuilt_df)
