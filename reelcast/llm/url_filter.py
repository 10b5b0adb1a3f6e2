"""Allow or block URLs using pattern rules, without a cross join of rules and URLs.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining URL tokens
to this inverted index yields candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    xxhash64,
)

from reelcast.operators.joins import lookup, size_aware_join
from reelcast.sources.workspace import materialize

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Exclude tokens adjacent to a wildcard, which may match only part of a URL token.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Catch-all token added to every URL; it indexes rules that have no literal token.
_ANY_TOKEN = ""


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with a ``url`` column.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased. The
    path follows up to ``?``, ``#`` or the end. ``rules_df`` must conform to ``RULE_SCHEMA``. A rule matches
    its host and all subdomains if its path is a prefix of the URL's path; ``*`` matches any characters
    within the host or the path. The longest rule takes precedence, and blocking rules win ties.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. Rules without a host or verdict are
    ignored, and a null rule path matches every path. Each input row, including duplicates, yields one output row.
    The four output columns are overwritten if present and all others are preserved; rows may be shuffled, so
    drop wide columns first. URLs may have any length, and either DataFrame may be empty.
    """
    url = coalesce("url", lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1))
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_df = pages_df.drop("rule", "verdict").withColumns(
        {"host": host, "path": path}
    )
    packed_df = parsed_df.select(
        concat("host", "path").alias("address"), struct("*").alias("page")
    )

    addresses_df = materialize(packed_df.select("address").distinct(), "addresses")
    tokens_df = addresses_df.select(
        "address", explode(_extract_tokens(col("address"), _TOKEN)).alias("token")
    )
    index_df = materialize(index_rules(rules_df, tokens_df), "rule-index")
    candidates_df = size_aware_join(
        tokens_df, index_df, ["token"], spread_by=["address"], how="inner"
    )
    precedence = struct(length("rule"), col("verdict") == "block", "rule", "verdict")
    matched_df = candidates_df.filter(regexp_like("address", "pattern"))
    verdicts_df = matched_df.groupBy("address").agg(F.max(precedence).alias("best"))
    verdicts_df = materialize(
        verdicts_df.select("address", "best.rule", "best.verdict"), "verdicts"
    )

    hashed_df = packed_df.withColumn("spread", xxhash64(col("page").cast("string")))
    joined_df = size_aware_join(
        hashed_df, verdicts_df, ["address"], spread_by=["spread"]
    )
    return joined_df.select(
        "page.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``verdict``, ``pattern`` and rarest ``token`` in ``url_tokens_df``."""
    host = _lower_ascii(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    pattern = concat(
        lit(r"(?s)^(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_tokens_df = rules_df.filter(
        (col("host") != "") & col("verdict").isNotNull()
    ).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(
            _extract_tokens(concat(host, lit("/"), path, lit("*")), _WHOLE_TOKEN)
        ).alias("token"),
    )
    token_counts_df = url_tokens_df.groupBy("token").count()
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    # The join key is skewed: all rules have the catch-all token, and most share a few others such as "com".
    joined_df = lookup(
        rule_tokens_df.distinct(), token_counts_df, ["token"], spread_by=["rule"]
    )
    return joined_df.groupBy("rule", "verdict", "pattern").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(pattern), 0), array(lit(_ANY_TOKEN))
    )


def _wildcard_to_regex(text: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
