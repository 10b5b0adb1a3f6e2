"""Assign films to train/test splits and folds, deterministically across runs and clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, md5, when, xxhash64

from reelcast.models.base import SEED
from reelcast.operators.running import with_prior_sums

# About 20% of hex digests sort below this prefix.
_TEST_HASH_THRESHOLD = "3333"


def is_test(seed: int = SEED) -> Column:
    """Return whether a film is in the test set, based on a hash of its id so it is stable as the table grows."""
    return md5(concat(col("id").cast("string"), lit(f"|{seed}"))) < _TEST_HASH_THRESHOLD


def with_split(films_df: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'test' for about 20% of films, otherwise 'train'."""
    return films_df.withColumn("split", when(is_test(), "test").otherwise("train"))


def get_split_sizes(films_df: DataFrame) -> tuple[int, int]:
    """Return the row counts of the training and test sets."""
    total_count, test_count = films_df.agg(count("*"), count_if(is_test())).first()
    return total_count - test_count, test_count


def with_folds(films_df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin in hash order so fold sizes differ by at most 1."""
    hashed_df = films_df.withColumn("_draw", xxhash64("id", lit(seed)))
    numbered_df = with_prior_sums(
        hashed_df, {"fold": lit(1)}, group=[], order=["_draw"], tiebreak=["id"]
    )
    return numbered_df.withColumn("fold", (col("fold") % num_folds).cast("int")).drop(
        "_draw"
    )
