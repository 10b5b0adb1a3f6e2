"""Array expressions that treat null arrays as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_size,
    concat_ws,
    exists,
    get,
    when,
)

from reelcast.functions.columns import or_default
from reelcast.functions.text import contains_any

EntryPredicate = Callable[[Column], Column]


def count_entries(entries: Column, predicate: EntryPredicate | None = None) -> Column:
    """Count the entries, optionally filtered by ``predicate``."""
    return or_default(
        array_size(entries if predicate is None else F.filter(entries, predicate))
    )


def first_entry(entries: Column, predicate: EntryPredicate) -> Column:
    """Return the first entry matching ``predicate``, or null if there is no match."""
    return get(F.filter(entries, predicate), 0)


def has_entry(entries: Column, value: str) -> Column:
    """Check whether the array contains ``value``. Never returns null."""
    return or_default(array_contains(entries, value), False)


def any_entry_contains(entries: Column, substrings: Iterable[str]) -> Column:
    """Check whether any entry contains any of the substrings. Never returns null."""
    return or_default(
        exists(entries, lambda entry: contains_any(entry, substrings)), False
    )


def join_entries(entries: Column, first: int | None = None) -> Column:
    """Join entries with commas, skipping nulls. If ``first`` is set, slice the array to that length beforehand."""
    return concat_ws(",", entries if first is None else F.slice(entries, 1, first))


def matching_rule_codes(rules: Mapping[str, Column]) -> Column:
    """Return the codes of the rules whose condition is true, in input order."""
    # Unlike array_compact, array_remove keeps the conditions eligible for codegen.
    return array_remove(
        array(
            *(when(condition, code).otherwise("") for code, condition in rules.items())
        ),
        "",
    )
