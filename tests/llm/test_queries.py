"""Test the corpus queries and the pipeline on the sample tables."""

import hashlib
import html
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelcast.llm import queries, statements
from reelcast.llm.__main__ import main
from reelcast.sources.workspace import materialize
from tests.comparing import assert_same_rows, index_by_key
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows
from tests.llm.test_decontamination import tokenise
from tests.llm.test_simhash import pairs_within_distance, fingerprint_by_hand
from tests.llm.test_substring_dedup import reference_dedup


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def windows_of(text):
    words = tokenise(text)
    return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}


@pytest.fixture(scope="module")
def small(data_root):
    return data_root / "sf0.001"


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.url_verdicts, statements.URL_VERDICTS),
        (queries.exact_duplicate_groups, statements.EXACT_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
    ],
    ids=["url_verdicts", "exact_duplicate_groups", "benchmark_contamination"],
)
def test_queries_match_reference_sql(spark, data_root, query, sql):
    data_dir = (
        data_root / "odd" if (data_root / "odd").exists() else data_root / "sf0.01"
    )
    with duckdb.connect() as conn:
        for table in ("documents", "pages", "benchmark"):
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        assert_same_rows(query(spark, str(data_dir)), pa.table(conn.sql(sql)))


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "toxic")
    rows = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 19 * confusion[1, 0]
        and confusion[1, 1] > 19 * confusion[0, 1]
    )


def test_language_accuracy_on_held_out_documents(spark, data_root):
    languages = read_column_by_id(data_root / "sf0.01", "documents", "lang")
    rows = (
        queries.document_languages(spark, str(data_root / "sf0.01"))
        .where("held_out")
        .collect()
    )
    assert sum(row.lang_pred == languages[row.doc_id] for row in rows) > 0.98 * len(
        rows
    )


def test_main_texts_match_article_content(spark, data_root):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(
            data_root / "sf0.01", "pages", "html"
        ).items()
    }
    assert (
        dict(
            queries.main_texts(spark, str(data_root / "sf0.01"))
            .select("page_id", "text")
            .collect()
        )
        == expected
    )


def test_fingerprints_are_written_as_unsigned_hexadecimal(spark, small):
    texts = read_column_by_id(small, "documents", "text")
    expected = {
        doc_id: f"{fingerprint_by_hand(text) % 2**64:016x}"
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            queries.near_duplicate_groups(spark, str(small))
            .select("doc_id", "fingerprint")
            .collect()
        )
        == expected
    )


def test_cli_writes_source_mix_close_to_corpus_size(spark, small, tmp_path):
    main(["source_mix", f"--data={small}", f"--output={tmp_path}"])
    plan = pq.read_table(tmp_path).to_pandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert plan.taken.sum() == pytest.approx(plan["size"].sum(), rel=0.05)


def test_repeated_passages_match_reference(spark, small):
    expected = reference_dedup(
        list(read_column_by_id(small, "documents", "text").items()), 50
    )
    summaries = (
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in expected
    )
    assert to_multiset(queries.repeated_passages(spark, str(small))) == Counter(
        summaries
    )


def test_contamination_reports_matching_benchmark_items(spark, small):
    item_ngrams = {
        str(item_id): windows_of(text)
        for item_id, text in read_column_by_id(small, "benchmark", "text").items()
    }
    rows = index_by_key(queries.benchmark_contamination(spark, str(small)), "doc_id")
    for doc_id, text in read_column_by_id(small, "documents", "text").items():
        doc_ngrams, row = windows_of(text), rows[doc_id]
        matched_ids = sorted(
            item_id for item_id in item_ngrams if item_ngrams[item_id] & doc_ngrams
        )
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        assert (row.n_items, row.items_sha256, row.contaminated) == (
            len(matched_ids),
            digest,
            bool(matched_ids),
        )
    assert any(row.contaminated for row in rows.values())


def test_pipeline_removes_toxic_duplicate_and_contaminated_documents(spark, small):
    output_rows = corpus_pipeline.run(spark, str(small)).collect()
    output_texts = {row.doc_id: row.text for row in output_rows}
    input_texts = read_column_by_id(small, "documents", "text")
    assert (
        output_texts.items() <= input_texts.items()
        and len(output_texts) > len(input_texts) / 3
    )
    assert {row.repetition for row in output_rows} == {1, 2, 3}

    assert not pairs_within_distance(
        list(map(fingerprint_by_hand, output_texts.values())), 2
    )
    benchmark_ngrams = set().union(
        *map(windows_of, read_column_by_id(small, "benchmark", "text").values())
    )
    assert not any(
        windows_of(text) & benchmark_ngrams for text in output_texts.values()
    )
    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, str(small))
        .where("predicted = 1")
        .collect()
    }
    assert toxic_ids and toxic_ids.isdisjoint(output_texts)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, small):
    rows = [
        (*row, source)
        for row in edge_case_rows()
        if len(row[1] or "") < 1000
        for source in (None, "web")
    ]
    docs_df = input_df = make_documents(
        spark, rows, "doc_id long, text string, source string"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(small)), "stage")
    assert set(to_multiset(docs_df, "score", "size")) == {("my score", "my size")}
