"""Test suffix arrays, matching statistics and substring deduplication against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelcast.llm.run_length_index import RunLengthIndex
from reelcast.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from reelcast.llm.suffix_array import build_suffix_array
from tests.llm.corpus import make_documents, edge_case_rows, random_text


def random_symbols(rng, size, alphabet_size):
    return np.array(
        rng.choices(range(alphabet_size + 1), [1] + [20] * alphabet_size, k=size) + [0],
        np.uint16,
    )


def reference_dedup(rows, window_size):
    texts = [
        (2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    results = Counter()
    for (original_id, _), (doc_id, text) in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(
            (run.start(), len(run[0])) for run in re.finditer(b"x+", duplicate_mask)
        )
        results[
            original_id,
            len(text),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(text, duplicate_mask)
                if not is_duplicate
            ),
        ] += 1
    return results


def run_dedup(spark, rows, settings=SubstringDedupSettings()):
    deduped_rows = remove_duplicate_substrings(
        make_documents(spark, rows), settings
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_rows
    )


@pytest.mark.parametrize("alphabet", [1, 2, 256])
def test_build_suffix_array(alphabet):
    symbols = np.tile(random_symbols(random.Random(6), 300, alphabet), 3)
    symbol_list = symbols.tolist()
    expected = sorted(
        range(len(symbol_list)),
        key=lambda start: symbol_list[start : symbol_list.index(0, start)],
    )
    assert build_suffix_array(symbols).tolist() == expected


@pytest.mark.parametrize("limit", [1, 4, 30])
def test_matching_statistics(limit):
    rng = random.Random(7)
    text = np.tile(random_symbols(rng, 400, 2), 2)
    query = np.concatenate(
        [random_symbols(rng, 500, 3), text[90:300], random_symbols(rng, 500, 2)]
    )
    text_bytes = bytes(text.tolist())
    query_bytes = bytes(query.tolist())

    def get_max_match_length(start):
        suffix = query_bytes[start : query_bytes.index(0, start)][:limit]
        return max(
            length for length in range(len(suffix) + 1) if suffix[:length] in text_bytes
        )

    assert RunLengthIndex(text).matching_statistics(query, limit).tolist() == list(
        map(get_max_match_length, range(len(query)))
    )


def test_duplicate_texts_do_not_change_run_count():
    text = np.array(random.Random(8).choices(range(1, 20), k=300) + [0], np.uint16)
    assert RunLengthIndex(np.tile(text, 50)).runs == RunLengthIndex(text).runs


@pytest.mark.parametrize(
    "settings",
    [
        SubstringDedupSettings(),
        SubstringDedupSettings(chunk_bytes=3000, shard_bytes=2000, crowd=8),
        SubstringDedupSettings(min_bytes=7, chunk_bytes=9000, crowd=20),
    ],
)
def test_dedup_matches_reference_regardless_of_partitioning(spark, settings):
    rng = random.Random(9)
    shared_text = random_text(rng, 25)
    texts = [random_text(rng, 80) for _ in range(5)]
    for _ in range(240):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        filler = random_text(rng, rng.randrange(12), vocabulary=3)
        fragments = [
            filler,
            source[start : start + rng.randrange(40, 200)],
            shared_text,
            "é",
        ]
        texts.append(
            "".join(rng.choices(fragments, k=4)) + "." if rng.random() < 0.8 else source
        )
    rows = (
        list(zip(rng.sample(range(1000), len(texts)), texts))
        + [(500, shared_text)] * 40
    )
    assert run_dedup(spark, rows, settings) == reference_dedup(rows, settings.min_bytes)


def test_dedup_respects_min_length_and_document_boundaries(spark):
    text = "".join(map(chr, range(48, 98)))
    rows = [
        (1, text[:25]),
        (2, text[25:]),
        (3, text),
        (4, f"~{text[:49]}~{text[1:]}"),
        (5, f"!{text}!"),
    ]
    assert {
        doc_id: spans for doc_id, _, spans, _ in run_dedup(spark, rows) if spans
    } == {5: ((1, 50),)}


def test_dedup_matches_reference_on_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "x" * 60)]
    assert run_dedup(spark, rows, SubstringDedupSettings(crowd=4)) == reference_dedup(
        rows, 50
    )


def test_corpus_is_shuffled_once(spark, capsys):
    deduped_df = remove_duplicate_substrings(
        make_documents(spark, [(doc_id, "y" * 80) for doc_id in range(9)]),
        SubstringDedupSettings(crowd=4),
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        final_plan.count("LocalTableScan") == 1 and final_plan.count("MapInArrow") == 2
    )


def test_empty_table(spark):
    assert not run_dedup(spark, [])
