"""Extract the main text of web pages with two-pass block classification, based on Pomikálek (2011).

The first pass classifies each block by link density, length and stop-word density. The second resolves
ambiguous blocks using their nearest good or bad neighbours. Markup provides additional signals: blocks
in boilerplate elements are dropped up front, and blocks inside an article are treated more leniently.
Python is only used to split pages into blocks; the rules are array expressions and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    exists,
    flatten,
    get,
    lit,
    lower,
    make_valid_utf8,
    size,
    split,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from reelcast.llm.html_blocks import CONTENT, FURNITURE, HEADING_TAGS, split_blocks
from reelcast.llm.texts import map_texts

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a about all an and are as at be been but by can for from had has have he her his if in is it its not of on or
    she that the their there they this to was we were which will with would you
    als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit nach nicht sich
    sie sind und von war wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne ou par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())

_BLOCK_SCHEMA = "text string, link_chars long, tag string, parent long, zone long, in_article boolean, article long"
_GOOD = "good"
_NEAR_GOOD = "near_good"
_SHORT = "short"
_BAD = "bad"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters, and densities are ratios from 0 to 1."""

    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7
    short_length: int = 70
    good_length: int = 150
    min_stop_density: float = 0.08
    good_stop_density: float = 0.18
    stop_words: Sequence[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the accepted blocks of each full ``html`` page, one per line in document order.

    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort
    basis, and nothing is truncated. Rows are processed independently, so null ids and duplicate rows need no
    special handling. An existing ``text`` column is overwritten and all others are preserved. Empty input
    returns no rows.
    """
    spark = pages.sparkSession
    schema = ArrayType(StructType.fromDDL(_BLOCK_SCHEMA))
    arrow_type = to_arrow_type(schema)

    def parse_blocks(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [split_blocks(html or "") for html in html_batch.to_pylist()], arrow_type
        )

    blocks = map_texts(spark, make_valid_utf8("html"), parse_blocks, schema)
    labelled = transform(
        "text",
        lambda block: block.withField("label", _classify_block(block, thresholds)),
    )
    pages = pages.withColumn("text", blocks).withColumn("text", labelled)
    for step in (
        _remove_boilerplate,
        _filter_titled_articles,
        _filter_article_blocks,
        _promote_near_good_blocks,
        _join_accepted_text,
    ):
        pages = pages.withColumn("text", step(col("text")))
    return pages


def _is_heading(block: Column) -> Column:
    return block["tag"].isin(*HEADING_TAGS)


def _in_article(block: Column) -> Column:
    return block["in_article"]


def _is_good(block: Column) -> Column:
    return block["label"] == _GOOD


def _classify_block(block: Column, thresholds: BlockThresholds) -> Column:
    """Classify a block independently of its neighbours (first pass)."""
    length = F.length(block["text"])
    words = split(lower(block["text"]), " ")
    stop_density = size(
        F.filter(words, lambda word: word.isin(*thresholds.stop_words))
    ) / size(words)
    max_link_density = when(
        _in_article(block), thresholds.max_link_density_in_article
    ).otherwise(thresholds.max_link_density)
    is_title = _in_article(block) & (block["tag"] == "h1")
    return (
        when((block["link_chars"] > max_link_density * length) & ~is_title, _BAD)
        .when(length < thresholds.short_length, _SHORT)
        .when(
            (length >= thresholds.good_length)
            & (stop_density >= thresholds.good_stop_density),
            _GOOD,
        )
        .when(
            (stop_density >= thresholds.min_stop_density)
            | _in_article(block)
            | (block["tag"] == "p"),
            _NEAR_GOOD,
        )
        .when(_is_heading(block), _SHORT)
        .otherwise(_BAD)
    )


def _remove_boilerplate(blocks: Column) -> Column:
    """Drop blocks in boilerplate zones.

    If the content zone has no good block, the first suspected boilerplate zone with both a title and a
    good block is treated as a content wrapper and kept.
    """
    good_zones = F.filter(blocks, _is_good)["zone"]
    titled_zones = F.filter(
        blocks, lambda block: (block["tag"] == "h1") & (block["zone"] != FURNITURE)
    )["zone"]
    wrapper_zone = when(
        ~array_contains(good_zones, CONTENT),
        get(array_intersect(titled_zones, good_zones), 0),
    )
    return _filter_with_page_context(
        blocks, wrapper_zone, lambda block, zone: block["zone"].isin(CONTENT, zone)
    )


def _filter_titled_articles(blocks: Column) -> Column:
    """Keep only articles with a title and a good block, if any exist.

    Other articles, whether siblings or nested, are assumed to be teasers or comments.
    """
    titled_ids = F.filter(
        blocks, lambda block: (block["tag"] == "h1") & (block["article"] > 0)
    )["article"]
    main_ids = array_intersect(titled_ids, F.filter(blocks, _is_good)["article"])
    return _filter_with_page_context(
        blocks,
        main_ids,
        lambda block, ids: (size(ids) == 0) | array_contains(ids, block["article"]),
    )


def _filter_with_page_context(
    blocks: Column, context: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Filter blocks by ``predicate(block, context)``, evaluating ``context`` once per page rather than per block."""
    return transform(
        array(context),
        lambda ctx: F.filter(blocks, lambda block: predicate(block, ctx)),
    )[0]


def _filter_article_blocks(blocks: Column) -> Column:
    """Only the declared article's blocks, unless it is a mere teaser beside good text elsewhere."""
    has_content = exists(
        blocks,
        lambda block: _in_article(block) & (_is_good(block) | (block["tag"] == "h1")),
    )
    use_article = has_content | (
        exists(blocks, _in_article) & ~exists(blocks, _is_good)
    )
    non_article_blocks = F.filter(blocks, lambda block: ~_in_article(block))
    return when(use_article, F.filter(blocks, _in_article)).otherwise(
        non_article_blocks
    )


def _promote_near_good_blocks(blocks: Column) -> Column:
    """Relabel near-good blocks as good, as a fallback for pages with no good block."""

    def promote(block: Column) -> Column:
        return when(
            block["label"] == _NEAR_GOOD, block.withField("label", lit(_GOOD))
        ).otherwise(block)

    return when(exists(blocks, _is_good), blocks).otherwise(transform(blocks, promote))


def _join_accepted_text(blocks: Column) -> Column:
    """Resolve ambiguous runs from the good or bad blocks around them (second pass) and join the accepted text."""
    indices = transform(
        blocks, lambda block, idx: when(block["label"].isin(_GOOD, _BAD), idx)
    )
    boundaries = array_compact(indices)

    def get_accepted_texts(prev_idx: Column, next_idx: Column) -> Column:
        prev_block = get(blocks, prev_idx)
        next_block = get(blocks, next_idx)
        segment = F.slice(blocks, prev_idx + 2, next_idx - prev_idx)
        return F.filter(
            segment,
            lambda block: _is_good(block)
            | _is_good_in_context(block, prev_block, next_block),
        )["text"]

    segments = zip_with(
        array_prepend(boundaries, -1),
        array_append(boundaries, size(blocks)),
        get_accepted_texts,
    )
    return array_join(flatten(segments), "\n")


def _is_good_in_context(
    block: Column, prev_block: Column, next_block: Column
) -> Column:
    """Check whether an ambiguous block has two good neighbours, or one plus another signal that it is content.

    A missing neighbour counts as good at an article boundary and as bad at a page boundary.
    """
    prev_is_good, next_is_good = (
        coalesce(_is_good(neighbour), _in_article(block))
        for neighbour in (prev_block, next_block)
    )
    is_likely_content = (block["label"] == _NEAR_GOOD) & (block["tag"] != "div")
    belongs_with_prev = (
        _in_article(block)
        | is_likely_content
        | (block["parent"] == prev_block["parent"])
    )
    belongs_with_next = (
        _in_article(block)
        | is_likely_content
        | (block["parent"] == next_block["parent"])
    )
    return (block["label"] != _BAD) & (
        (prev_is_good & next_is_good)
        | (
            prev_is_good
            & belongs_with_prev
            & (~_is_heading(block) | (block["tag"] == "h1"))
        )
        | (next_is_good & (belongs_with_next | _is_heading(block)))
    )
