"""Test block-based exact deduplication against a reference that groups by the full text."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelcast.llm import exact_dedup
from reelcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows


def reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    return groups.values()


def expected_rows(rows):
    return Counter(
        (doc_id, group[0][0], len(group), rank == 0)
        for group in reference_groups(rows)
        for rank, (doc_id, _) in enumerate(group)
    )


@pytest.mark.parametrize("buckets", [1, 2**20])
def test_distinguishes_texts_with_shared_blocks(spark, monkeypatch, buckets):
    monkeypatch.setattr(exact_dedup, "_SORT_BUCKETS", buckets)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["ab", "ba", "a", "é", " "], k=rng.randrange(9)))
        for _ in range(2000)
    ]
    rows = list(enumerate(texts + ["ab ab ba ab a"] * 1000))
    actual = find_exact_duplicates(make_documents(spark, rows), block_bytes=2)
    assert to_multiset(
        actual, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_rows(rows)


@pytest.fixture
def items(spark):
    """Return skewed data: two values with 1,000 rows each, and 500 values with two rows each."""
    return spark.range(3000).selectExpr(
        "id AS row_key", "0 AS position", "if(id < 2000, id % 2, id div 2) AS value"
    )


def test_assigns_ids_to_large_duplicate_groups_without_join(items, capsys):
    items_with_ids = exact_dedup._name(items, items)
    items_with_ids.explain()
    assert "Join" not in capsys.readouterr().out
    group_sizes = Counter(row.name for row in items_with_ids.collect())
    assert (group_sizes.pop(-1), group_sizes.pop(-2)) == (1000, 1000) and Counter(
        group_sizes.values()
    ) == {2: 500}


def test_ids_stay_distinct_on_hash_collision_with_frequent_value(items, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7))
    pairs = set(
        exact_dedup._name(items.withColumn("content", col("value")), items)[
            "content", "name"
        ].collect()
    )
    assert len(pairs) == len({value_id for _, value_id in pairs}) == 502


def test_edge_case_rows(spark):
    docs = make_documents(spark, edge_case_rows())
    assert to_multiset(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == expected_rows(edge_case_rows())
    deduplicated = drop_exact_duplicates(docs, block_bytes=2**16)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(*group[0], "my kept") for group in reference_groups(edge_case_rows())]
    assert to_multiset(deduplicated, "doc_id", "text", "kept") == Counter(expected)


def test_dropping_duplicates_shuffles_documents_once(
    spark, capsys, no_automatic_broadcast
):
    drop_exact_duplicates(make_documents(spark, [(1, "a"), (2, "a")])).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\[row_key#\d+, document#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
