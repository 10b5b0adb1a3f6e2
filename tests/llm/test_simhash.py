"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from reelcast.llm.components import connected_components
from reelcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    compute_fingerprint,
    assign_grid_cells,
    link_fingerprints,
    find_near_duplicates,
)
from reelcast.sources.tables import create_small_dataframe
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows, random_text


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint_by_hand(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def groups_of(edges):
    groups = {}
    for left, right in edges:
        merged = groups.get(left, frozenset([left])) | groups.get(
            right, frozenset([right])
        )
        groups |= dict.fromkeys(merged, merged)
    return groups


def pairs_within_distance(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        compute_fingerprint("A\tÉ  b".encode(), 3)
        == spark.range(1).select(xxhash64(lit("a É b"))).first()[0]
    )


@pytest.mark.parametrize("distance, segments", [(2, 32), (1, 16), (3, 8), (2, 2)])
def test_grid_components_match_brute_force(spark, distance, segments):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(600):
        bits_to_flip = rng.sample(
            range(64) if rng.random() < 0.5 else range(58, 64), rng.randint(1, 4)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = [signed(fingerprint) for fingerprint in fingerprints]
    fingerprints_df = create_small_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges_df = link_fingerprints(
        fingerprints_df, SimHashSettings(max_distance=distance, segments=segments)
    )
    assert groups_of(edges_df.collect()) == groups_of(
        pairs_within_distance(set(fingerprints), distance)
    )


def test_splits_skewed_cell_and_preserves_components(spark):
    rng = random.Random(5)
    # Each fingerprint has one bit set per segment, so they all map to the same grid point.
    colliding = [
        sum(
            1 << 2 * segment + (segment > 15 and rng.randrange(2))
            for segment in range(32)
        )
        for _ in range(1200)
    ]
    neighbours = [
        rng.choice(colliding) ^ 1 << rng.randrange(64) ^ rng.randrange(2) << 62
        for _ in range(300)
    ]
    fingerprints = set(map(signed, colliding + neighbours))
    fingerprints_df = create_small_dataframe(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )

    def get_max_cell_size(settings):
        return (
            assign_grid_cells(fingerprints_df, settings)
            .groupBy("cell")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert (
        get_max_cell_size(SimHashSettings()) < 50
        and get_max_cell_size(SimHashSettings(crowd=len(fingerprints))) > 1100
    )
    assert groups_of(
        link_fingerprints(fingerprints_df).distinct().collect()
    ) == groups_of(pairs_within_distance(fingerprints, 2))


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(node, 999) for node in range(500, 600)]
        + [(-1, -2)] * 2
    )
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "left long, right long"),
            links_at_once=24,
        ).collect()
    )
    groups = groups_of(edges)
    assert labels.keys() == groups.keys() and len(set(labels.values())) == 3
    assert all(root in groups[node] for node, root in labels.items())


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    rng = random.Random(4)
    originals = [random_text(rng, 400) for _ in range(8)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randrange(8))}"
        for _ in range(80)
    ] + ["One", "one two"]
    rows = [*enumerate(texts), *edge_case_rows()]
    doc_fingerprints = [(doc_id, fingerprint_by_hand(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = groups_of([*zip(distinct, distinct), *pairs_within_distance(distinct, 2)])
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    docs_df = make_documents(spark, rows)
    expected = Counter(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert (
        to_multiset(
            find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (get_min_doc_id(min(group)),) for group in set(groups.values())
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
