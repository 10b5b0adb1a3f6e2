"""Test source mixing against a reference water-filling implementation."""

import random
from collections import Counter
from itertools import cycle

import pytest

from reelcast.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows, random_text

SCHEMA = "doc_id long, text string, source string"
MIX = MixSettings((5, 2, 1))

_rng = random.Random(5)
_SOURCES = _rng.choices(
    ["A", "b", "c", "é", "🎬", "\uffff", None], [1, 60, 9, 4, 3, 12, 20], k=900
)
ROWS = [
    (doc_id, random_text(_rng, _rng.randrange(400)), source)
    for doc_id, source in enumerate(_SOURCES)
]
ROWS += [(*row, "odd") for row in edge_case_rows()] + [
    (7000, None, "silent"),
    (*ROWS[1][:2], "A"),
]


def count_tokens(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        tokens_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                3 * size if source in capped else tokens_per_weight * weights[source]
            )
            for source, size in sizes.items()
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(make_documents(spark, ROWS, SCHEMA), MIX).collect()


def test_targets_are_capped_and_met(plan):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += count_tokens(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle(MIX.weights))))
    assert (
        1
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes) - 1
    )

    assert Counter((row.doc_id, row["size"]) for row in plan) == Counter(
        (row[0], count_tokens(row[1])) for row in ROWS
    )
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            row.taken == row.repeats * row["size"] and 0 <= row.repeats <= 3
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_mixed_corpus_matches_plan_regardless_of_partitioning(spark, plan):
    docs = make_documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    mixed = mix_sources(docs, MIX)
    assert set(mixed.columns) == set(docs.columns)
    expected = Counter(
        (row.doc_id, row.source, "my size") for row in plan for _ in range(row.repeats)
    )
    assert to_multiset(mixed, "doc_id", "source", "size") == expected


def test_named_weights_respect_max_epochs_when_budget_exceeds_caps(spark):
    rows = (
        plan_mix(
            make_documents(spark, ROWS, SCHEMA),
            MixSettings({"A": 1, None: 3}, max_epochs=2),
        )
        .filter("size > 0")
        .collect()
    )
    assert all(row.repeats == (2 if row.source in ("A", None) else 0) for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_tokens(spark, rows):
    assert mix_sources(make_documents(spark, rows, SCHEMA), MIX).isEmpty()
