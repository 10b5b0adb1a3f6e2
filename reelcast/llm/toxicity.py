"""Lexicon-based toxicity scoring with fuzzy matching and quotation handling.

Each word is matched with a Levenshtein automaton over the lexicon's trie. A hit contributes its term's
weight at that edit distance, multiplied by a context factor from the surrounding words: lower if the term
is quoted or reported, higher if it is directed at someone. Nearby hits accumulate, and a logistic function
maps the total for the text's most toxic passage to a score.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    greatest,
    lit,
    log1p,
    make_valid_utf8,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reelcast.llm.levenshtein import LexiconAutomaton
from reelcast.llm.texts import PackedTexts, Words, build_byte_lookup, map_texts

THRESHOLD = 0.3
HALF_LIFE = 200.0

# English, German, French and Spanish words that indicate reported speech or direct address.
REPORTING_WORDS = """
    said says wrote writes called quoted quotes word words term slur insult
    sagte schrieb nannte zitat wort schimpfwort dit écrit traité mot insulte dijo escribió llamó palabra insulto
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself bist dich dir dein tu toi vous tú usted ustedes".split()
)

_HIT_SCHEMA = StructType(
    [
        StructField("position", LongType()),
        StructField("word", StringType()),
        StructField("term", StringType()),
        StructField("distance", LongType()),
        StructField("weight", DoubleType()),
        StructField("context", DoubleType()),
    ]
)
_WORD_BYTES = build_byte_lookup(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_MASKING_BYTES = build_byte_lookup(b"!$*@")
_QUOTES = '"“”„«»‹›'
_OPENING_QUOTE = re.compile(
    rf"(?:(?<!\S)[(\[]?[{_QUOTES}'‘](?!\s)|«\s)(?:[^{_QUOTES}'’\n]|['’](?=\w))*\Z"
)
_CLOSING_QUOTE = re.compile(rf"[^{_QUOTES}\n]*?[{_QUOTES}'’](?!\w)")


@dataclass(frozen=True)
class ContextRules:
    """Multipliers for a hit's weight, based on the ``window`` words on either side of it."""

    window: int = 6
    quoted: float = 0.15
    reported: float = 0.5
    addressed: float = 1.5
    reporting_words: frozenset[str] = frozenset(REPORTING_WORDS)
    addressing_words: frozenset[str] = frozenset(SECOND_PERSON_WORDS)

    def factor(self, before: str, after: str) -> float:
        """Return the context factor for a hit, given the lowercase text before and after it."""
        context_words = re.findall(r"\w+", f"{before} {after}")
        factor = (
            1.0 if self.reporting_words.isdisjoint(context_words) else self.reported
        )
        if _CLOSING_QUOTE.match(after) and _OPENING_QUOTE.search(before):
            return factor * self.quoted
        return (
            factor
            if self.addressing_words.isdisjoint(context_words)
            else factor * self.addressed
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and the logistic function that maps its evidence to a score.

    ``terms`` maps lowercase terms and stems (``stem*``), strongest first, to their weights at edit distances
    0, 1 and 2. ``ordinary`` is an allowlist of harmless words that resemble a term. The log odds of a text are
    ``bias + slope * ln(1 + evidence)``, where a hit's contribution halves every ``half_life`` words.
    """

    terms: Mapping[str, Sequence[float]]
    ordinary: frozenset[str] = frozenset()
    context: ContextRules = ContextRules()
    bias: float = -4.0
    slope: float = 3.0
    half_life: float = HALF_LIFE

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        """The lexicon automaton, built once per worker and updated with each batch it processes."""
        return LexiconAutomaton(list(self.terms))

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the list of lexicon hits for each text."""
        packed, words = split_words(texts)
        encoded = words.values.dictionary_encode()
        vocab, vocab_ids = (
            encoded.dictionary.cast(pa.string()).to_numpy(False).tolist(),
            encoded.indices.to_numpy(),
        )
        term_ids, distances = self.automaton.match(vocab)
        term_ids[
            [i for i in np.flatnonzero(term_ids >= 0) if vocab[i] in self.ordinary]
        ] = -1

        hit_indices = np.flatnonzero(term_ids[vocab_ids] >= 0)
        text_indices, vocab_ids = (
            np.searchsorted(words.offsets, hit_indices, "right") - 1,
            vocab_ids[hit_indices],
        )
        terms = pa.array(list(self.terms), pa.string()).take(term_ids[vocab_ids])
        weights = [
            self.terms[term][distance]
            for term, distance in zip(terms.to_pylist(), distances[vocab_ids])
        ]
        factors = [
            self._context_factor(packed, words, *location)
            for location in zip(text_indices.tolist(), hit_indices.tolist())
        ]
        fields = [
            hit_indices - words.offsets[text_indices],
            encoded.dictionary.take(vocab_ids).cast(pa.string()),
            terms,
        ]
        fields += [
            distances[vocab_ids],
            pa.array(weights, pa.float64()),
            pa.array(factors, pa.float64()),
        ]
        hit_offsets = np.searchsorted(hit_indices, words.offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            hit_offsets, pa.StructArray.from_arrays(fields, _HIT_SCHEMA.names)
        )

    def evidence(self, hits: Column) -> Column:
        """Return the peak running sum of context-adjusted hit weights, with exponential decay per word.

        Decay stops isolated hits from accumulating in a long text, and taking the peak stops clean text
        from diluting an abusive passage.
        """

        def build_state(position: Column, level: Column, peak: Column) -> Column:
            return struct(
                position.cast("long").alias("position"),
                level.alias("level"),
                peak.alias("peak"),
            )

        def add_hit(acc: Column, hit: Column) -> Column:
            decayed = acc["level"] * F.pow(
                0.5, (hit["position"] - acc["position"]) / self.half_life
            )
            level = decayed + hit["weight"] * hit["context"]
            return build_state(hit["position"], level, greatest(acc["peak"], level))

        return aggregate(hits, build_state(lit(0), lit(0.0), lit(0.0)), add_hit)["peak"]

    def _context_factor(
        self, packed: PackedTexts, words: Words, text_idx: int, word_idx: int
    ) -> float:
        left = word_idx - self.context.window - 1
        right = word_idx + self.context.window + 1
        start = (
            words.starts[left] + words.lengths[left]
            if left >= words.offsets[text_idx]
            else packed.offsets[text_idx]
        )
        end = (
            words.starts[right]
            if right < words.offsets[text_idx + 1]
            else packed.offsets[text_idx + 1]
        )
        before = packed.content[start : words.starts[word_idx]]
        after = packed.content[words.starts[word_idx] + words.lengths[word_idx] : end]
        return self.context.factor(before.decode(), after.decode())


def split_words(texts: pa.Array) -> tuple[PackedTexts, Words]:
    """Tokenize texts into lowercase words, keeping any one of ``! $ * @`` between letters as an obfuscated letter."""
    packed = PackedTexts.of(pc.utf8_lower(texts))
    data = packed.data
    word_mask = packed.is_in(_WORD_BYTES).copy()
    # Exclude Latin-1 symbols, U+2000 to U+2FFF (punctuation and symbols) and emoji by their UTF-8 lead byte.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        word_mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = (
            False
        )
    word_mask[1:-1] |= (
        packed.is_in(_MASKING_BYTES)[1:-1] & word_mask[:-2] & word_mask[2:]
    )
    return packed, packed.words(word_mask)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full ``text``, along with the ``hits`` it is based on.

    Each hit contains its ``position`` in words, the ``word``, the matched ``term``, their edit ``distance``,
    the term's ``weight`` at that distance and the ``context`` factor. Null and empty texts have no hits and
    get the minimum score. Rows are scored independently, so null ids and duplicate rows need no special
    handling. Existing ``hits`` and ``score`` columns are overwritten and all others are preserved. Empty
    input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    hits = map_texts(
        spark,
        make_valid_utf8("text"),
        lambda texts: broadcast_model.value.hits(texts),
        ArrayType(_HIT_SCHEMA),
    )
    log_odds = model.bias + model.slope * log1p(model.evidence(col("hits")))
    return docs.withColumn("hits", hits).withColumn("score", 1 / (1 + exp(-log_odds)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns regardless of name."""
    packed = docs.select("text", struct("*").alias("original"))
    return (
        score_toxicity(packed, model)
        .filter(col("score") < threshold)
        .select("original.*")
    )
