"""Column helpers for flags, default values and exact sums."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

NamedColumns = dict[str, Column]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def or_default(value: Column | str, default: object = 0) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(value, lit(default))


def matches_struct(record: Column, names: Iterable[str]) -> Column:
    """Check whether the named columns match the corresponding struct fields, using null-safe equality."""
    return reduce(
        and_, (col(name).eqNullSafe(record[name]) for name in names), lit(True)
    )


def row_sum(values: Iterable[Column]) -> Column:
    """Return the row-wise sum, or null if any value is null."""
    return reduce(add, values)


def to_decimal(amount: Column | str) -> Column:
    """Cast a whole-dollar amount to decimal so sums stay exact where a bigint would overflow."""
    return (col(amount) if isinstance(amount, str) else amount).cast("decimal(20,0)")


def safe_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is 0."""
    return try_divide(total.cast("double"), count)


def double_array(names: Iterable[str]) -> Column:
    """Combine the named numeric columns into an array of doubles."""
    return expr("array({})".format(", ".join(f"double(`{name}`)" for name in names)))
