"""Equi-joins for large tables with potentially skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from reelcast.session import get_shuffle_partitions

_SALT_COLUMN = "_salt"
BROADCAST_THRESHOLD_BYTES = 32 * 2**20


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a salt column by hashing ``spread_by``, so salts are deterministic across task retries."""
    num_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(_SALT_COLUMN, pmod(xxhash64(*spread_by), lit(num_salts)))


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a salted join of ``fact_df`` to a ``dim_df`` of any size that has few rows per join key.

    Salting distributes each key's fact rows across many tasks. Dimension rows are replicated only for
    salts present in the fact table, so rare keys add no overhead. ``fact_df`` is scanned twice.
    """
    fact_df = _with_salt(fact_df, spread_by)
    salted_dim_df = fact_df.select(*on, _SALT_COLUMN).distinct().join(dim_df, list(on))
    return fact_df.join(salted_dim_df, [*on, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def size_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    how: str = "left",
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``fact_df`` to ``dim_df``, broadcasting ``dim_df`` if its estimated size is at most ``max_bytes``.

    Otherwise both sides are shuffled; pass ``spread_by`` to salt the join if keys can repeat in ``fact_df``.
    The size estimate needs an extra scan, so ``dim_df`` should be cheap to read twice.
    """
    if _estimate_size_in_bytes(dim_df) <= max_bytes:
        return fact_df.join(broadcast(dim_df), list(on), how)
    if spread_by:
        return lookup(fact_df, dim_df, on, spread_by=spread_by, how=how)
    return fact_df.join(dim_df, list(on), how)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    *,
    spread_by: Sequence[str] = (),
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Semi-join ``df`` to the distinct keys in ``keys_df`` on all key columns, using :func:`size_aware_join`."""
    return size_aware_join(
        df,
        keys_df,
        keys_df.columns,
        spread_by=spread_by,
        how="left_semi",
        max_bytes=max_bytes,
    )


def make_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`filter_by_keys` for tables without key skew. The size of ``keys_df`` is estimated once."""
    lookup_df = (
        broadcast(keys_df)
        if _estimate_size_in_bytes(keys_df) <= BROADCAST_THRESHOLD_BYTES
        else keys_df
    )
    return lambda df: df.join(lookup_df, keys_df.columns, "left_semi")
