"""Language identification using a bidirectional GRU over UTF-8 bytes.

Texts are split into consecutive windows so that thousands can be processed in one matrix operation and
the per-byte cost is independent of text length. The network predicts language probabilities for every
byte, and these are mean-pooled over the whole text to determine its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelcast.llm.arrays import split_ranges
from reelcast.llm.gru import PADDING, ByteGru
from reelcast.llm.texts import PackedTexts, map_texts

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 384
_SAMPLE_HASH_RANGE = 2**40


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Training samples at most ``max_rows`` documents, split equally across languages, and takes an excerpt of
    ``excerpt_chars`` from each at a random offset. More than ``max_languages`` distinct labels raises an error.
    """

    units: int = 16
    window_bytes: int = 64
    max_rows: int = 8000
    excerpt_chars: int = 1024
    max_languages: int = 1000
    steps: int = 300
    batch_size: int = 96
    learning_rate: float = 0.02
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteGru
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language, or 0 for empty texts."""
        packed = PackedTexts.of(texts)
        text_indices, starts, lengths = split_ranges(
            packed.offsets[:-1], packed.lengths, self.window_bytes
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                packed, starts[batch], lengths[batch], self.window_bytes
            )
            byte_probs = (
                self.network.probabilities(windows) * (windows != PADDING)[:, None]
            )
            np.add.at(
                sums, text_indices[batch], byte_probs.sum(axis=0).T.astype(sums.dtype)
            )
        return sums / np.maximum(packed.lengths, 1)[:, None]


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a bounded sample that is independent of partitioning.

    Rows with a null language or no letters are ignored, and duplicate texts are sampled once. If there
    are no valid rows, the model always predicts ``und``.
    """
    sample = _sample_excerpts(docs, settings)
    rng = np.random.default_rng(settings.seed)
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,), ByteGru.untrained(1, 1, rng), settings.window_bytes
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    batches = _generate_training_batches(
        PackedTexts.of(sample["excerpt"]), labels, settings, rng
    )
    learning_rates = np.linspace(
        settings.learning_rate, 0, settings.steps, endpoint=False
    ).tolist()
    network = ByteGru.untrained(settings.units, len(languages), rng).trained(
        batches, learning_rates
    )
    return LanguageModel(tuple(languages.tolist()), network, settings.window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with score 0. Ties go to the language that sorts
    first. Rows are scored independently, so null ids and duplicates need no special handling. Existing
    output columns are overwritten and all others are preserved. Empty input returns no rows.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        language = np.where(
            probs.any(axis=1),
            np.array(model.languages)[probs.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(language == UNDETERMINED, 0.0, probs.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(language), pa.array(score)], ["lang_pred", "score"]
        )

    valid_text = when(col("text").rlike(_LETTER), col("text"))
    prediction = map_texts(
        docs.sparkSession,
        valid_text,
        predict_batch,
        StructType.fromDDL("lang_pred string, score double"),
    )
    scored = docs.drop("lang_pred", "score").withColumn("lang_pred", prediction)
    return scored.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def _sample_excerpts(docs: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Return a stratified training sample of excerpts from texts that hash below their language's cutoff."""
    sample_hash = pmod(
        xxhash64(lit(settings.seed), "text"), lit(_SAMPLE_HASH_RANGE)
    ).alias("draw")
    valid_docs = docs.filter(isnotnull("lang") & col("text").rlike(_LETTER)).select(
        "lang", "text", sample_hash
    )
    counts = (
        valid_docs.groupBy("lang")
        .agg(count_distinct("draw"))
        .limit(settings.max_languages + 1)
        .collect()
    )
    if len(counts) > settings.max_languages:
        raise ValueError(
            f"The documents have more than {settings.max_languages} languages"
        )
    if not counts:
        return pa.table({})
    cutoffs = (
        (lang, _SAMPLE_HASH_RANGE * settings.max_rows / len(counts) / count)
        for lang, count in counts
    )
    cutoff = create_map(*map(lit, chain.from_iterable(cutoffs)))[col("lang")]
    num_offsets = greatest(length("text") - settings.excerpt_chars + 1, lit(1))
    excerpt = substring(
        "text", (col("draw") % num_offsets + 1).cast("int"), settings.excerpt_chars
    )
    sample = valid_docs.select(
        (col("draw") / cutoff).alias("place"), "lang", excerpt.alias("excerpt")
    ).filter("place < 1")
    return sample.distinct().orderBy(*sample.columns).limit(settings.max_rows).toArrow()


def _generate_training_batches(
    texts: PackedTexts,
    labels: np.ndarray,
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows. A quarter are truncated to mimic a text's final window."""
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(
            len(labels), settings.batch_size, p=sample_weights / sample_weights.sum()
        )
        text_lengths = texts.lengths[rows]
        target_lengths = np.minimum(
            rng.integers(1, 4 * settings.window_bytes, len(rows)), settings.window_bytes
        )
        lengths = np.minimum(text_lengths, target_lengths)
        starts = texts.offsets[rows] + rng.integers(0, text_lengths - lengths + 1)
        yield _extract_windows(texts, starts, lengths, settings.window_bytes), labels[
            rows
        ]


def _extract_windows(
    texts: PackedTexts, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    steps = np.arange(width)[:, None]
    return np.where(
        steps < lengths,
        texts.data.take(starts + steps, mode="clip").astype(np.int16),
        PADDING,
    )
