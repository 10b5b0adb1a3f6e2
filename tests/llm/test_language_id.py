"""Test the GRU and language identification on synthetic languages."""

import random

import numpy as np
import pytest

from reelcast.llm.gru import PADDING, ByteGru
from reelcast.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import to_multiset, make_documents, edge_case_rows

SCHEMA = "doc_id long, text string, lang string"
SETTINGS = LanguageSettings(steps=80, max_rows=240)

# The first two languages use the same characters, so only character order distinguishes them.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "other": ["жа", "ön", "日"],
}


def make_sentence(rng, lang, num_words=8):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(num_words)
    )


def make_corpus(seed, weights):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights, k=600)
    return [
        (doc_id, make_sentence(rng, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


TRAINING_ROWS = (
    make_corpus(15, [30, 3, 1])
    + [(*row, None) for row in edge_case_rows()]
    + [(1, None, "up"), (2, "123", "digits")]
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents(spark, TRAINING_ROWS, SCHEMA), SETTINGS)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(16)
    network = ByteGru(
        *(5 * array.astype(float) for array in ByteGru.untrained(3, 4, rng))
    )
    sequences = rng.choice([0, 1, 2, 255, PADDING], (7, 5))
    labels = rng.integers(0, 4, 5)
    for name, gradient in network.gradient(sequences, labels)[1]._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_networks = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            perturbed.gradient(sequences, labels)[0] for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = identify_languages(
        make_documents(spark, make_corpus(17, [1, 1, 1]), SCHEMA), model
    ).collect()
    assert len(rows) == 600 and all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows
    )


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained = fit_language_model(
        make_documents(spark, TRAINING_ROWS[::-1] * 2, SCHEMA), SETTINGS
    )
    assert retrained.languages == ("down", "other", "up") and all(
        map(np.array_equal, retrained.network, model.network)
    )


def test_prediction_uses_entire_text(spark, model):
    rng = random.Random(18)
    text = f"{make_sentence(rng, 'up', 10_000)} {make_sentence(rng, 'down', 30_000)}"
    row = identify_languages(make_documents(spark, [(1, text)]), model).first()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.05))


def test_edge_case_rows(spark, model):
    rows = identify_languages(
        make_documents(spark, [*edge_case_rows(), (1, "12 + 3 € 🎬")]), model
    ).collect()
    assert len(rows) == len(edge_case_rows()) + 1
    for row in rows:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not any(map(str.isalpha, row.text or ""))
        )
        assert row.hits == "my hits"


def test_empty_tables(spark, model):
    empty_docs = make_documents(spark, [], SCHEMA)
    assert identify_languages(empty_docs, model).isEmpty()
    untrained_predictions = identify_languages(
        make_documents(spark, [(1, "text")]), fit_language_model(empty_docs)
    )
    assert to_multiset(untrained_predictions, "lang_pred", "score") == {("und", 0): 1}
