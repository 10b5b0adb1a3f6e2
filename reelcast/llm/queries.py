"""Queries that take ``(spark, data_dir)`` and run the operators on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from reelcast.llm.decontamination import compute_benchmark_overlap
from reelcast.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from reelcast.llm.html_extraction import extract_main_text
from reelcast.llm.language_id import fit_language_model, identify_languages
from reelcast.llm.mixing import MixSettings, plan_mix
from reelcast.llm.simhash import find_near_duplicates
from reelcast.llm.substring_dedup import remove_duplicate_substrings
from reelcast.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from reelcast.llm.toxicity_training import fit_toxicity_model
from reelcast.llm.url_filter import RULE_SCHEMA, apply_url_rules
from reelcast.operators.joins import size_aware_join
from reelcast.sources.tables import create_small_dataframe

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SOURCE_MIX = MixSettings(weights=(5, 2, 1), max_epochs=3)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on labelled documents outside the holdout set. Conflicting labels resolve to toxic."""
    labels = (
        read(spark, data_dir, "labels")
        .filter(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    docs = (
        read(spark, data_dir, "documents")
        .filter(~is_held_out())
        .select("doc_id", "text")
    )
    return fit_toxicity_model(
        size_aware_join(docs, labels, ["doc_id"], spread_by=["text"], how="inner")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict under ``URL_RULES``. Unmatched pages are allowed."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and lexicon hit count."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(), "score", predicted, size("hits").alias("n_hits")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group's representative and a digest of the normalized text."""
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    groups = find_exact_duplicates(read(spark, data_dir, "documents"), carry=[digest])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes under ``SOURCE_MIX``."""
    plan = plan_mix(read(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining text."""
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and digest of the matching items."""
    overlap = compute_benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    docs = read(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )
