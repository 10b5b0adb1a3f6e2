"""Test benchmark overlap against a brute-force n-gram lookup."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelcast.llm.decontamination import (
    OverlapSettings,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows, random_text

ITEM_SCHEMA = "item_id long, text string"

_rng = random.Random(10)
ITEMS = [
    (item_id, random_text(_rng, _rng.randrange(3, 30), vocabulary=9))
    for item_id in range(20)
]
ITEMS += [
    ITEMS[0],
    (0, "Élan Vital"),
    (None, random_text(_rng, 12)),
    (30, None),
    (31, "?!"),
]
ITEMS += [(32, "la " * 40), (33, ITEMS[1][1])]


def _random_excerpt():
    words = (_rng.choice(ITEMS)[1] or "").split()
    separator, start, length = map(
        _rng.choice, ([" ", ", ", "_\n"], [0, 0, 3], [9, 10, 11, 99])
    )
    return separator.join(words[start : start + length]).title()


ROWS = [
    (doc_id, f"{random_text(_rng, 5, 12)} {_random_excerpt()} {_random_excerpt()}")
    for doc_id in range(150)
]
ROWS += [*edge_case_rows(), (200, "la " * 3000), (201, "élan vital")]


def tokenise(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text):
    ngram_index = defaultdict(set)
    for item_id, item_text in ITEMS:
        words = tokenise(item_text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    words = tokenise(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return len(words), len(hit_positions), frozenset(item_ids)


@pytest.mark.parametrize(
    "settings",
    [OverlapSettings(), OverlapSettings(shard_bytes=500, benchmark_block_bytes=500)],
)
def test_overlap_matches_reference_regardless_of_sharding(spark, settings):
    rows = compute_benchmark_overlap(
        make_documents(spark, ROWS), make_documents(spark, ITEMS, ITEM_SCHEMA), settings
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(match.item_id for match in row.matches),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_overlap(text)) for doc_id, text in ROWS
    )


def test_reports_longest_matches_with_positions(spark):
    benchmark = make_documents(
        spark, [("quiz", "a b c d e f g")], "item_id string, text string"
    )
    docs = make_documents(
        spark, [(1, "x b c d e x a b x e f g"), (2, "a b"), (3, "c d")]
    )
    actual = dict(
        compute_benchmark_overlap(docs, benchmark, OverlapSettings(min_words=3))
        .select("doc_id", "matches")
        .collect()
    )
    assert actual == {1: [(1, 4, "quiz"), (9, 3, "quiz")], 2: [], 3: []}


def test_drops_contaminated_documents(spark):
    docs = make_documents(spark, ROWS)
    clean_docs = drop_contaminated(docs, make_documents(spark, ITEMS, ITEM_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    expected = [
        (doc_id, text, "my n_hit")
        for doc_id, text in ROWS
        if not reference_overlap(text)[1]
    ]
    assert to_multiset(clean_docs, "doc_id", "text", "n_hit") == Counter(expected)


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents(spark, []), make_documents(spark, ITEMS, ITEM_SCHEMA)
    ).isEmpty()
    assert drop_contaminated(
        make_documents(spark, ROWS), make_documents(spark, [], ITEM_SCHEMA)
    ).count() == len(ROWS)
