"""Scan texts for credentials and filter out false positives with a random forest.

A permissive regex extracts candidates. The forest classifies each using its length, character class
transitions, dictionary word coverage, path and context words. It is trained with Spark ML on labelled
findings and then compiled to SQL expressions, so scanning needs no Python UDFs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from reelcast.functions.columns import alias_columns
from reelcast.llm.rows import row_key
from reelcast.sources.workspace import ScratchSpace

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple("""
    access account admin api app auth base build cache change client config connection data default demo dev dummy
    enter environment error example factory fake file get handler here host index insert item key list load local
    login main manager message model name none null number page pass password path placeholder private public
    redacted replace request response sample secret server service session set setting string test the todo token
    type update user value version with word xxx your
    """.split())

# Any value of 8 or more characters after "=" or ":", and any run of 16 or more key characters with a digit.
_CANDIDATE_PATTERN = (
    r"""(?<=[=:][ "']?|[=:] ["'])(?<![^ "'=:])[!#-&*+\-./0-9?-Z^_a-z~]{8,}+={0,2}"""
    r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}"
)
_CONTEXT_CHARS = 48
_WORDS_BEFORE, _WORDS_AFTER = 3, 2
_LOWER = "[a-z]"
_UPPER = "[A-Z]"
_DIGIT = "[0-9]"
_SIGN = "[^A-Za-z0-9]"


@dataclass(frozen=True)
class ScanSettings:
    """Random forest hyperparameters and training settings.

    Training samples at most ``max_rows`` labelled findings by seeded hash. The context and path vocabularies
    each keep the ``max_words`` most informative words that occur in at least ``min_word_rows`` rows.
    """

    trees: int = 24
    depth: int = 7
    max_rows: int = 20_000
    max_words: int = 200
    min_word_rows: int = 5
    dictionary: Sequence[str] = DICTIONARY
    seed: int = 42


@dataclass(frozen=True)
class SecretModel:
    """A random forest stored as one SQL expression per tree, with per-word log odds of a secret."""

    trees: Sequence[str]
    neighbour_odds: Mapping[str, float]
    path_odds: Mapping[str, float]
    dictionary: Sequence[str]

    def features(self) -> dict[str, Column]:
        """Build the feature columns from a finding's ``value``, ``before``, ``after`` and ``path``."""
        value, length = col("value"), F.length("value")
        dictionary_pattern = "|".join(
            map(re.escape, sorted(self.dictionary, key=len, reverse=True))
        )

        def match_ratio(pattern: str) -> Column:
            return regexp_count(value, lit(pattern)) / length

        features = {
            "value_length": length,
            "digit_share": match_ratio(_DIGIT),
            "hex_share": match_ratio("[0-9a-fA-F]"),
            "kind_changes": match_ratio(
                "|".join(
                    f"{char_class}(?!{char_class}|$)"
                    for char_class in (_LOWER, _UPPER, _DIGIT, _SIGN)
                )
            ),
            "case_changes": match_ratio(f"{_LOWER}(?={_UPPER})|{_UPPER}(?={_LOWER})"),
            "digit_changes": match_ratio(f"{_DIGIT}(?=[A-Za-z])|[A-Za-z](?={_DIGIT})"),
            "sign_changes": match_ratio(f"{_SIGN}(?!{_SIGN}|$)"),
            "repeats": match_ratio(r"(.)(?=\1)"),
            "dictionary_coverage": 1
            - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        }
        contexts = ("neighbour", _context_words(), self.neighbour_odds), (
            "path",
            _path_words(),
            self.path_odds,
        )
        for name, tokens, log_odds in contexts:
            log_odds_map = create_map(
                *map(lit, chain.from_iterable({**log_odds, "": 0.0}.items()))
            )
            token_log_odds = array_append(
                transform(tokens, log_odds_map.__getitem__), 0.0
            )
            features |= {
                f"{name}_for": array_max(token_log_odds),
                f"{name}_against": array_min(token_log_odds),
            }
        return features


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Extract one row per candidate secret from each document's full ``text``, reading its path from ``path_col``.

    Returns ``doc_id``, ``path``, ``start`` (zero-based character offset), ``value`` and the context ``before``
    and ``after`` it, stopping at adjacent candidates. Null and empty texts yield no candidates; ids and paths
    may be null. Rows with the same id, path and text are deduplicated. Other columns are not read.
    """
    pattern = lit(_CANDIDATE_PATTERN)
    matching_docs = docs.select("doc_id", "text", col(path_col).alias("path")).filter(
        regexp_like("text", pattern)
    )
    segments = matching_docs.select(
        row_key("path").alias("row_key"),
        F.split("text", pattern).alias("gaps"),
        regexp_extract_all("text", pattern, 0).alias("values"),
    )
    exploded = segments.select(
        "row_key", "gaps", posexplode_outer("values").alias("number", "value")
    )
    before, after = (get("gaps", col("number") + offset) for offset in (0, 1))
    candidates = exploded.select(
        "row_key",
        "number",
        "value",
        (F.length(before) + F.length("value")).alias("advance"),
        F.right(before, lit(_CONTEXT_CHARS)).alias("before"),
        F.left(after, lit(_CONTEXT_CHARS)).alias("after"),
    ).distinct()
    start = F.sum("advance").over(
        Window.partitionBy("row_key").orderBy("number")
    ) - F.length("value")
    return candidates.select(
        "row_key.doc_id",
        "row_key.path",
        start.alias("start"),
        "value",
        "before",
        "after",
    )


def fit_secret_model(
    findings: DataFrame, settings: ScanSettings = ScanSettings()
) -> SecretModel:
    """Train on candidates from :func:`find_candidates` labelled with a boolean ``is_secret`` column.

    Rows missing a label or value are ignored, and duplicates are dropped. Unless both classes are
    present, nothing can be ruled out and the model flags every candidate.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid_findings = (
        findings.select(*columns)
        .filter(isnotnull("is_secret") & (col("value") != ""))
        .distinct()
    )
    sort_keys = [xxhash64(lit(settings.seed), *columns), *columns]
    with ScratchSpace(findings.sparkSession) as scratch:
        sample = scratch.materialize(
            valid_findings.orderBy(*sort_keys).limit(settings.max_rows), "findings"
        )
        positives, negatives = sample.agg(
            count_if("is_secret"), count_if(~col("is_secret"))
        ).first()
        if not positives or not negatives:
            return SecretModel(["1D"], {}, {}, settings.dictionary)
        log_odds = (
            _compute_word_log_odds(sample, words, positives / negatives, settings)
            for words in (_context_words(), _path_words())
        )
        model = SecretModel([], *log_odds, settings.dictionary)

        features = model.features()
        train_df = sample.coalesce(1).select(
            *alias_columns(features), col("is_secret").cast("double").alias("label")
        )
        train_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        forest = RandomForestClassifier(
            numTrees=settings.trees, maxDepth=settings.depth, seed=settings.seed
        )
        model_dir = scratch.new_folder("forest")
        forest.fit(
            scratch.materialize(train_df.select("features", "label"), "features")
        ).save(model_dir)
        trees: dict[int, dict[int, Row]] = defaultdict(dict)
        for tree_id, node in (
            findings.sparkSession.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData")
            .collect()
        ):
            trees[tree_id][node.id] = node
    return replace(
        model,
        trees=[
            _tree_to_sql(trees[tree_id], 0, list(features)) for tree_id in sorted(trees)
        ],
    )


def score_candidates(
    candidates: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add the forest's ``score`` (0 to 1) and an ``is_secret`` flag for scores at or above ``threshold``.

    Existing output columns are overwritten and all others are preserved. Empty input returns no rows.
    """
    features_df = candidates.drop("score", "is_secret").select(
        struct("*").alias("finding"), *alias_columns(model.features())
    )
    score_sum = aggregate(
        array(*map(expr, model.trees)), lit(0.0), lambda acc, x: acc + x
    )
    scored = features_df.select(
        "finding.*", (score_sum / len(model.trees)).alias("score")
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _tokenize(column: str) -> Column:
    return regexp_extract_all(lower(coalesce(column, lit(""))), lit(r"\p{L}+"), 0)


def _context_words() -> Column:
    return concat(
        F.slice(reverse(_tokenize("before")), 1, _WORDS_BEFORE),
        F.slice(_tokenize("after"), 1, _WORDS_AFTER),
    )


def _path_words() -> Column:
    return _tokenize("path")


def _compute_word_log_odds(
    sample: DataFrame, words: Column, prior_odds: float, settings: ScanSettings
) -> dict[str, float]:
    """Return the smoothed log odds of a secret, relative to the prior, for the most informative words."""
    positives = count_if("is_secret")
    negatives = count_if(~col("is_secret"))
    word_stats = (
        sample.select("is_secret", explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            log((positives / prior_odds + 1) / (negatives + 1)).alias("odds"),
            count("*").alias("rows"),
        )
    )
    frequent_words = word_stats.filter(col("rows") >= settings.min_word_rows)
    top_words = frequent_words.orderBy(
        desc(F.abs("odds") * sqrt("rows")), "word"
    ).limit(settings.max_words)
    return dict(top_words.select("word", "odds").collect())


def _tree_to_sql(
    nodes: Mapping[int, Row], node_id: int, feature_names: Sequence[str]
) -> str:
    """Compile a subtree to a SQL expression that returns the fraction of secrets in a finding's leaf node."""
    node = nodes[node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
    left, right = (
        _tree_to_sql(nodes, child_id, feature_names)
        for child_id in (node.leftChild, node.rightChild)
    )
    split = node["split"]
    return f"IF({feature_names[split.featureIndex]} <= {split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"
