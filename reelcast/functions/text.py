"""Unicode-aware string predicates and utilities."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_count, regexp_replace, when

_NON_WORD = r"[^\p{L}\p{N}_]"


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Whitespace-only strings count as non-empty."""
    return text.isNotNull() & (text != "")


def default_if_empty(text: Column, default: str | None) -> Column:
    """Replace null or empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, regardless of word boundaries."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def contains_any_ignore_case(column: str, substrings: Iterable[str]) -> Column:
    """Check whether the named column contains any of the substrings, ignoring case."""
    return expr(
        " OR ".join(
            f"contains(lower(`{column}`), {_to_sql_literal(substring.lower())})"
            for substring in substrings
        )
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(
        f"CAST(array({', '.join(map(_to_sql_literal, values))}) AS array<string>)"
    )


def _to_sql_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\{])", r"\\\1", text) + "'"


def contains_word(text: Column, words: Iterable[str]) -> Column:
    """Check for a case-insensitive whole-word match (no adjacent letter, digit or underscore) on any of ``words``."""
    alternation = "|".join(re.escape(word) for word in words)
    return text.rlike(rf"(?iu)(?:\A|{_NON_WORD})(?:{alternation})(?:\z|{_NON_WORD})")


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def word_count(text: Column) -> Column:
    """Count whitespace-delimited tokens."""
    return regexp_count(text, lit(r"(?U)\S+"))
