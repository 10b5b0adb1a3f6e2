"""Test every corpus query and the pipeline on empty and all-null tables."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelcast.llm import queries
from reelcast.operators.tasks import run_concurrently

ROW_PRESERVING_QUERIES = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.exact_duplicate_groups,
    queries.main_texts,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_languages,
)


@pytest.mark.parametrize("rows", [0, 2], ids=["no rows", "only nulls"])
def test_queries_preserve_row_count_and_pipeline_output_is_empty(
    spark, data_root, tmp_path, rows
):
    for table in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_table(data_root / "sf0.001" / f"{table}.parquet").schema
        null_table = pa.table(
            {field.name: pa.nulls(rows, field.type) for field in schema}
        )
        pq.write_table(null_table, tmp_path / f"{table}.parquet")

    def count_result_rows(query) -> int:
        return len(query(spark, str(tmp_path)).collect())

    jobs = [
        partial(count_result_rows, query)
        for query in (corpus_pipeline.run, *ROW_PRESERVING_QUERIES)
    ]
    assert run_concurrently(spark, jobs) == [0, *[rows] * len(ROW_PRESERVING_QUERIES)]
