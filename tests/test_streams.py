"""Check that streams match the batch SQL regardless of micro-batch boundaries, ordering, duplicates and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelcast.catalogue.people import build_profiles
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.tables import INPUT_SCHEMAS, load, read_stream
from reelcast.streaming import fetches, totals
from tests.comparing import assert_same_rows, run_reference_sql


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def deliver(spark, data_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table as three randomly ordered files with overlapping rows.

    The query fails immediately after its nth table write and is then restarted.
    """

    def run_with_restart(table_name, start_query, fail_after_write):
        table = pq.read_table(data_dir / f"{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        for file_index, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(
                table.take(np.append(row_indices, shuffled_indices[:20])),
                input_dir / f"{file_index}.parquet",
            )

        original_merge, writes = KeyedTable.merge, []

        def merge_with_injected_failure(self, *args, **kwargs):
            original_merge(self, *args, **kwargs)
            writes.append(self.path)
            if len(writes) == fail_after_write:
                raise RuntimeError("stopped for the test")

        monkeypatch.setattr(KeyedTable, "merge", merge_with_injected_failure)
        stream = read_stream(
            spark, str(input_dir), INPUT_SCHEMAS[table_name], files_per_batch=1
        )
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return run_with_restart


def test_film_table_matches_batch_after_restart(spark, data_dir, deliver, tmp_path):
    deliver(
        "film_fetches",
        lambda stream: fetches.maintain_films(stream, str(tmp_path)),
        fail_after_write=2,
    )
    assert_same_rows(
        fetches.read_films(spark, str(tmp_path)),
        run_reference_sql("stream_film_documents", data_dir),
    )


def test_fetch_outcomes_match_batch_after_restart(spark, data_dir, deliver, tmp_path):
    deliver(
        "film_fetches",
        lambda stream: fetches.maintain_outcomes(stream, str(tmp_path)),
        fail_after_write=2,
    )
    counts_df = fetches.outcome_table(spark, str(tmp_path)).read()
    assert_same_rows(counts_df, run_reference_sql("stream_fetch_outcomes", data_dir))


def test_month_counts_recover_from_failure_at_end_of_micro_batch(
    spark, data_dir, deliver, tmp_path
):
    films_df = load(spark, str(data_dir), "films")
    output_dir = str(tmp_path)
    deliver(
        "film_updates",
        lambda stream: totals.MONTH_COUNTS.maintain(films_df, stream, output_dir),
        fail_after_write=4,
    )
    counts_df = totals.MONTH_COUNTS.table(spark, output_dir).read()
    assert_same_rows(counts_df, run_reference_sql("stream_month_competition", data_dir))
