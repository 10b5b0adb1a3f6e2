"""Test the toxicity lexicon automaton, context rules and training. Insults and misspellings are synthetic test data."""

import random
from collections import Counter

import pytest

from reelcast.llm import levenshtein
from reelcast.llm.levenshtein import LexiconAutomaton, get_max_edit_distance
from reelcast.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from reelcast.llm.toxicity_training import _count_word_contexts, fit_toxicity_model
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows, random_text

MODEL = ToxicityModel(
    {"nitwit": (6, 4, 0), "blockhead": (6, 4, 3)}, ordinary=frozenset({"blockheat"})
)
LABELLED_SCHEMA = "text string, toxic int"


def edit_distance(source, target):
    prev_row = row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
            if (
                i > 1
                and j
                and (source[i - 2], source_char) == (target_char, target[j - 1])
            ):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def flag_toxic_texts(spark, model, texts):
    scores = dict(
        score_toxicity(make_documents(spark, list(enumerate(texts))), model)
        .select("text", "score")
        .collect()
    )
    return {text: score >= THRESHOLD for text, score in scores.items()}


def test_automaton_finds_nearest_term(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_TRANSITIONS", 500)
    monkeypatch.setattr(levenshtein, "_WORDS_AT_ONCE", 200)
    rng = random.Random(11)
    terms = ["".join(rng.choices("abé", k=rng.randint(2, 11))) for _ in range(40)]
    words = [
        "".join(rng.choices("abé🎬", [9, 9, 9, 1], k=rng.randrange(13)))
        for _ in range(1200)
    ]

    def find_nearest_term(word):
        candidates = (
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        )
        return min(
            (
                entry
                for entry in candidates
                if entry[0] <= get_max_edit_distance(terms[entry[1]])
            ),
            default=(-1, -1),
        )

    term_indices, distances = LexiconAutomaton(terms).match(words)
    assert list(zip(distances, term_indices)) == list(
        map(find_nearest_term, words)
    ) and set(distances) == {-1, 0, 1, 2}


def test_stem_matches_only_longer_words():
    term_indices, _ = LexiconAutomaton(["dolt*", "doltish"]).match(
        ["dolt", "dolts", "doltishly", "dol", "adolts", "daltish"]
    )
    assert term_indices.tolist() == [-1, 0, 0, -1, -1, 1]


def test_flags_misspellings_but_not_quotations(spark):
    expected = {
        "What a NITWIT.": True,
        "such a n1twit": True,
        "n!twit…": True,
        "a real niwtit": True,
        "blokhed🎬": True,
        '"Fine" was all, nitwit, and "bye"': True,
        "it's that nitwit's fault, isn't it": True,
        'He shouted "go away, you nitwit" and left.': False,
        "Sie rief „nitwit“ und ging.": False,
        "The word 'blockhead' is rude.": False,
        "a blockheat plant": False,
        "outwit them": False,
    }
    assert flag_toxic_texts(spark, MODEL, expected) == expected


def test_sparse_hits_do_not_accumulate_and_clean_text_does_not_dilute_score(spark):
    low_weight_model = ToxicityModel({"dolt": (1, 0, 0)})
    clean_text = "fine " * 2000
    texts = [
        f"{clean_text} dolt " * 50,
        f"{clean_text * 25} dolt, dolt and dolt {clean_text * 25}",
        "dolt, dolt and dolt",
    ]
    rows = (
        score_toxicity(make_documents(spark, list(enumerate(texts))), low_weight_model)
        .orderBy("doc_id")
        .select("score")
        .collect()
    )
    sparse_score, padded_score, unpadded_score = (row.score for row in rows)
    assert sparse_score < THRESHOLD <= padded_score == unpadded_score


def test_hits_include_scoring_details(spark):
    (row,) = score_toxicity(
        make_documents(spark, [(1, "well, you Nitwitt")]), MODEL
    ).collect()
    assert row.hits == [(2, "nitwitt", "nitwit", 1, 4.0, MODEL.context.addressed)]


def test_training_learns_toxic_terms_and_ignores_benign_words_in_duplicates(spark):
    rng = random.Random(12)
    rows = [
        (f"{random_text(rng, 20)} {rng.choice(['', 'grumbold'])}", 0)
        for _ in range(900)
    ]
    rows += [
        (
            f"{random_text(rng, 10)} {rng.choice(['grumbolt', 'snörkel'])} {random_text(rng, 10)}",
            1,
        )
        for _ in range(60)
    ]
    rows += [("the teapot is a grumbolt", 1)] * 50 + [
        (None, 0),
        (None, 1),
        ("grumbolt", None),
        ("", 0),
    ]
    model = fit_toxicity_model(make_documents(spark, rows, LABELLED_SCHEMA))
    assert set(model.terms) == {"grumbolt", "snörkel"}
    expected = {
        "a Grumbolt": True,
        "you snorkel": True,
        "a grumbold": False,
        "the teapot": False,
    }
    assert flag_toxic_texts(spark, model, expected) == expected


def test_duplicate_toxic_texts_with_common_words_do_not_change_lexicon(spark):
    rng = random.Random(14)
    common_words = ["the", "teapot", "is"]

    def make_text(insult=""):
        return " ".join(
            f"{random_text(rng, 2)} {word} {random_text(rng, 2)}"
            for word in [*common_words, insult]
        )

    rows = [(make_text(), 0) for _ in range(5400)] + [
        (make_text(rng.choice(["grumbolt", "snörkel"])), 1) for _ in range(600)
    ]
    duplicate_row = ("the teapot is " * 60 + "grumbolt", 1)
    baseline_model, model = (
        fit_toxicity_model(
            make_documents(spark, rows + [duplicate_row] * copies, LABELLED_SCHEMA)
        )
        for copies in (1, 3000)
    )
    assert (
        set(model.terms) == {"grumbolt", "snörkel"}
        and model.terms == baseline_model.terms
    )
    expected = {"a grumbolt": True, "a snörkel": True, "the teapot is": False}
    assert flag_toxic_texts(spark, model, expected) == expected


def test_word_context_counts_match_distinct_neighbour_pairs(spark):
    rng = random.Random(15)
    rows = [
        (random_text(rng, rng.randrange(40), vocabulary=30), rng.random() < 0.4)
        for _ in range(2000)
    ]
    rows += rows[:500] + [
        (None, True),
        ("", False),
        ("söle", True),
        ("söle", False),
        ("a b", True),
        ("b a", True),
    ]
    contexts = set()
    for text, toxic in rows:
        words = [None, *(text or "").split(), None]
        contexts |= {
            (word, toxic, left, right)
            for left, word, right in zip(words, words[1:], words[2:])
        }
    context_counts = Counter(context[:2] for context in contexts)
    actual = to_multiset(
        _count_word_contexts(
            make_documents(spark, rows, "text string, toxic boolean").select(
                "text", "toxic"
            )
        )
    )
    assert actual == Counter(
        {
            (word, context_counts[word, False], context_counts[word, True])
            for word, _ in context_counts
        }
    )
    assert max(context_counts.values()) > 400


def test_training_learns_stem_from_word_forms_seen_once(spark):
    rng = random.Random(13)
    rows = [(random_text(rng, 20), 0) for _ in range(200)] + [("zork", 0)]
    rows += [
        (f"{random_text(rng, 9)} zork{suffix}", 1)
        for suffix in "s ed ing y ish er ly ful".split()
    ]
    expected = {"such zorkness": True, "zork": False}
    assert (
        flag_toxic_texts(
            spark,
            fit_toxicity_model(make_documents(spark, rows, LABELLED_SCHEMA)),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("nitwit", 1)], [("nitwit", 0)], [("nitwit", 1)] + [("nitwit", 0)] * 9],
)
def test_model_trained_on_uninformative_labels_flags_nothing(spark, rows):
    assert flag_toxic_texts(
        spark,
        fit_toxicity_model(make_documents(spark, rows, LABELLED_SCHEMA)),
        ["nitwit"],
    ) == {"nitwit": False}


def test_drop_toxic_preserves_edge_case_rows_and_scans_long_texts_fully(spark):
    docs_df = make_documents(
        spark,
        [
            *edge_case_rows(),
            (1, "fine " * 500_000 + "nitwit"),
            (None, "nitwit"),
            (None, "nitwit"),
        ],
    )
    filtered_df = drop_toxic(docs_df, MODEL)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "text", "score") == Counter(
        (*row, "my score") for row in edge_case_rows()
    )


def test_empty_table(spark):
    assert score_toxicity(make_documents(spark, []), MODEL).isEmpty()
