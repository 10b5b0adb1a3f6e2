"""Train a toxicity lexicon and its misspelling weights from labelled documents.

Training uses all labelled documents, without sampling. A word is selected as a term if it occurs in toxic
documents far more often than expected by chance. Occurrences are deduplicated by their neighbouring words,
so benign words in a heavily duplicated toxic text are not misclassified as abusive. Counts for the forms
of a rare word are aggregated under their common stem.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    isnotnull,
    left,
    length,
    lit,
    log1p,
    make_valid_utf8,
    split,
    substring_index,
)
from pyspark.sql.types import StructType

from reelcast.llm.arrays import is_run_start
from reelcast.llm.levenshtein import WILDCARD, LexiconAutomaton
from reelcast.llm.texts import map_texts, iter_slices
from reelcast.llm.toxicity import (
    HALF_LIFE,
    ContextRules,
    ToxicityModel,
    score_toxicity,
    split_words,
)
from reelcast.operators.tasks import ship_package
from reelcast.session import get_shuffle_partitions
from reelcast.sources.workspace import ScratchSpace

_CLASSES = "clean", "toxic"
_PACKED_SCHEMA = "bucket long, toxic boolean, contexts string"
_BUCKETS_PER_TASK = 8
_STEM_LENGTHS = list(range(4, 11))
_MIN_STEM_FORMS = 4
_NEWTON_STEPS = 100
_CALIBRATION_PENALTY = 0.02


@dataclass(frozen=True)
class LexiconSettings:
    """Priors and model size limits for lexicon training.

    The prior assumes about ``expected_terms`` abusive words, each with ``odds_ratio`` times the baseline
    odds of occurring in a toxic text. Words with multiple toxic contexts and a posterior probability of at
    least ``min_belief`` are selected, up to the ``max_terms`` strongest. ``variant_trust`` is the prior
    fraction of a term's weight given to words at edit distance one or two; the ``max_ordinary`` most frequent
    benign variants get no weight. ``context`` and ``half_life`` are passed through to the model.
    """

    expected_terms: int = 100
    odds_ratio: float = 300.0
    min_belief: float = 0.1
    variant_trust: tuple[float, float] = (0.6, 0.4)
    max_terms: int = 20_000
    max_ordinary: int = 200_000
    context: ContextRules = ContextRules()
    half_life: float = HALF_LIFE


def fit_toxicity_model(
    labelled_df: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> ToxicityModel:
    """Fit a model on rows with a ``text`` column and a ``toxic`` label of 0 or 1.

    Rows with a null label are ignored, and null text is treated as empty. If either class is missing,
    no terms are selected and the model flags nothing.
    """
    spark = labelled_df.sparkSession
    ship_package(spark)
    examples_df = labelled_df.select(
        make_valid_utf8("text").alias("text"), col("toxic").cast("boolean")
    )
    with ScratchSpace(spark) as scratch:
        examples_df = scratch.materialize(
            examples_df.filter(isnotnull("toxic")), "labelled"
        )
        counts_df = scratch.materialize(_count_word_contexts(examples_df), "word-uses")
        vocab_size, clean_count, toxic_count = counts_df.agg(
            count("*"), *map(F.sum, _CLASSES)
        ).first()
        if not clean_count or not toxic_count:
            return ToxicityModel({}, context=settings.context)
        toxic_rate = toxic_count / (clean_count + toxic_count)
        strengths = _compute_term_strengths(
            counts_df.unionByName(_count_stem_contexts(counts_df)),
            vocab_size,
            toxic_rate,
            settings,
        )
        variants_df = scratch.materialize(
            _find_variants(counts_df, list(strengths)), "variants"
        )
        return _calibrate_model(
            _build_lexicon(strengths, variants_df, toxic_rate, settings), examples_df
        )


def _count_word_contexts(examples_df: DataFrame) -> DataFrame:
    """Return each word's exact count of distinct neighbour pairs in ``clean`` and in ``toxic`` texts."""
    buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(examples_df.sparkSession)
    packed_df = examples_df.mapInArrow(
        partial(_pack_contexts, buckets=buckets), _PACKED_SCHEMA
    )
    context = explode(split("contexts", "\n")).alias("context")
    # Identical contexts share a bucket, so they are exploded and deduplicated without a second shuffle.
    distinct_df = (
        packed_df.repartition("bucket").select("bucket", "toxic", context).distinct()
    )
    by_word = distinct_df.groupBy(substring_index("context", " ", 1).alias("word"))
    return by_word.agg(
        count_if(~col("toxic")).alias("clean"), count_if("toxic").alias("toxic")
    )


def _pack_contexts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch slice's distinct contexts as "word left right" lines, one row per bucket and label.

    One row per context would inflate the shuffle size. The bucket is a hash of all three words, which
    distributes a frequent word across all tasks. At text boundaries, the missing neighbour is an empty string.
    """
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            words = split_words(batch["text"][batch_slice])[1]
            if not len(words.values):
                continue
            encoded = words.values.dictionary_encode()
            vocabulary = pa.concat_arrays([pa.array([b""]), encoded.dictionary])
            word_ids = encoded.indices.to_numpy() + 1
            text_ids = np.repeat(
                np.arange(len(words.offsets) - 1), np.diff(words.offsets)
            )
            in_same_text = text_ids[1:] == text_ids[:-1]
            left_ids = np.append(0, word_ids[:-1] * in_same_text)
            right_ids = np.append(word_ids[1:] * in_same_text, 0)
            labels = batch["toxic"][batch_slice].cast(pa.int64()).to_numpy()[text_ids]
            hashes = np.fromiter(map(zlib.crc32, vocabulary.to_numpy(False)), np.int64)
            bucket_ids = (
                hashes[word_ids] + (hashes[left_ids] >> 1) + (hashes[right_ids] >> 2)
            ) % buckets

            context_table = pa.table(
                {
                    "group": 2 * bucket_ids + labels,
                    "word": word_ids,
                    "left": left_ids,
                    "right": right_ids,
                }
            )
            context_table = context_table.group_by(
                context_table.column_names, use_threads=False
            ).aggregate([])
            # Sort so that lines with a common prefix are adjacent, which improves compression.
            context_table = context_table.take(
                np.argsort(
                    context_table["group"].to_numpy() * len(vocabulary)
                    + context_table["word"].to_numpy()
                )
            )
            group_ids, *token_ids = (
                column.to_numpy() for column in context_table.columns
            )
            lines = pc.binary_join_element_wise(
                *map(vocabulary.cast(pa.string()).take, token_ids), " "
            )
            starts = np.flatnonzero(is_run_start(group_ids))
            contexts = pc.binary_join(
                pa.ListArray.from_arrays(np.append(starts, len(group_ids)), lines), "\n"
            )
            yield pa.record_batch(
                {
                    "bucket": group_ids[starts] // 2,
                    "toxic": group_ids[starts] % 2 == 1,
                    "contexts": contexts,
                }
            )


def _count_stem_contexts(counts_df: DataFrame) -> DataFrame:
    """Sum context counts by word prefix, keeping prefixes with at least ``_MIN_STEM_FORMS`` mostly toxic words."""
    stems_df = counts_df.withColumn("letters", explode(lit(_STEM_LENGTHS))).filter(
        col("letters") < length("word")
    )
    stem = concat(left("word", "letters"), lit(WILDCARD)).alias("word")
    toxic_form_count = count_if(col("toxic") > col("clean")).alias("forms")
    stem_counts_df = stems_df.groupBy(stem).agg(
        *(F.sum(label).alias(label) for label in _CLASSES), toxic_form_count
    )
    return stem_counts_df.filter(col("forms") >= _MIN_STEM_FORMS).drop("forms")


def _compute_term_strengths(
    counts_df: DataFrame, vocab_size: int, toxic_rate: float, settings: LexiconSettings
) -> dict[str, float]:
    """Return terms by descending strength: the posterior probability of being abusive times the log odds ratio."""
    clean_count, toxic_count = map(col, _CLASSES)
    prior_odds = min(settings.expected_terms / vocab_size, 0.01)
    log_normaliser = math.log1p(toxic_rate * (settings.odds_ratio - 1))
    posterior = 1 / (
        1
        + exp(
            (clean_count + toxic_count) * log_normaliser
            - toxic_count * math.log(settings.odds_ratio)
        )
        / prior_odds
    )
    strength = posterior * (
        log1p(toxic_count / toxic_rate) - log1p(clean_count / (1 - toxic_rate))
    )
    terms_df = counts_df.filter(
        (toxic_count > 1) & (posterior >= settings.min_belief)
    ).select("word", strength.alias("strength"))
    return dict(
        terms_df.orderBy(desc("strength"), "word").limit(settings.max_terms).collect()
    )


def _find_variants(counts_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return non-term words that fuzzy-match a term, with the ``term`` index and edit ``distance``."""
    spark = counts_df.sparkSession
    automaton = spark.sparkContext.broadcast(LexiconAutomaton(terms))

    def match_nearest_terms(words: pa.Array) -> pa.Array:
        is_term = pc.is_in(words, pa.array(terms, words.type))
        return pa.StructArray.from_arrays(
            automaton.value.match(words.to_pylist()), ["term", "distance"], mask=is_term
        )

    match = map_texts(
        spark,
        col("word"),
        match_nearest_terms,
        StructType.fromDDL("term long, distance long"),
    )
    return (
        counts_df.withColumn("match", match)
        .select(*counts_df.columns, "match.*")
        .filter("distance >= 0")
    )


def _build_lexicon(
    strengths: dict[str, float],
    variants_df: DataFrame,
    toxic_rate: float,
    settings: LexiconSettings,
) -> ToxicityModel:
    """Build the model, weighting each term's misspellings by how far their observed toxic rate exceeds the base rate."""
    is_toxic = col("toxic") > col("clean")
    variant_counts_df = (
        variants_df.filter("distance > 0")
        .groupBy("term", "distance")
        .agg(count("*"), count_if(is_toxic))
    )
    variant_factors = np.tile([1.0, *settings.variant_trust], (len(strengths), 1))
    for term_index, distance, variant_count, toxic_count in variant_counts_df.collect():
        variant_factors[term_index, distance] = max(
            variant_factors[term_index, distance]
            + toxic_count
            - toxic_rate * variant_count,
            0,
        ) / (variant_count + 1)
    benign_df = (
        variants_df.filter(~is_toxic)
        .orderBy(desc("clean"), "word")
        .limit(settings.max_ordinary)
    )
    weights = {
        term: tuple((strength * factors).tolist())
        for (term, strength), factors in zip(strengths.items(), variant_factors)
    }
    benign_words = frozenset(row.word for row in benign_df.select("word").collect())
    return ToxicityModel(
        weights, benign_words, settings.context, half_life=settings.half_life
    )


def _calibrate_model(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit bias and slope by logistic regression on a log-evidence histogram, regularised towards the defaults."""
    evidence_bin = F.round(log1p(model.evidence(col("hits"))), 2).alias("level")
    histogram_df = (
        score_toxicity(examples_df, model)
        .groupBy(evidence_bin)
        .agg(count("*"), count_if("toxic"))
    )
    bins, doc_counts, toxic_counts = np.array(sorted(histogram_df.collect()), float).T
    inputs = np.stack([np.ones_like(bins), bins])
    default_params = np.array([model.bias, model.slope])
    params = default_params.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(params @ inputs / 2)) / 2
        gradient = inputs @ (
            doc_counts * probs - toxic_counts
        ) + _CALIBRATION_PENALTY * (params - default_params)
        hessian = (
            inputs * doc_counts * probs * (1 - probs)
        ) @ inputs.T + _CALIBRATION_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(np.abs(step).max(), 1)
    return replace(model, bias=float(params[0]), slope=max(float(params[1]), 0.0))
