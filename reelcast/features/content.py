"""Features derived from a film's text fields: genres, keywords, companies, title and age rating.

Genres, keywords and companies use case-insensitive substring matching, so 'war' also matches 'award'.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, length, when

from reelcast.films import FAMILY_RATINGS, GENRES, MAIN_RATINGS
from reelcast.functions.columns import NamedColumns, flag, or_default
from reelcast.functions.text import (
    contains_word,
    contains_any_ignore_case,
    strip_whitespace,
    word_count,
)

GENRE_COLUMNS = {f"genre_{genre.lower().replace(' ', '_')}": genre for genre in GENRES}

# Keywords that identify each theme.
THEME_KEYWORDS = {
    "keyword_superhero": (
        "superhero",
        "super hero",
        "marvel",
        "dc comics",
        "comic book",
    ),
    "keyword_sequel_keyword": ("sequel", "based on novel", "based on comic"),
    "keyword_family_friendly": ("animation", "family", "children", "pixar", "animated"),
    "keyword_action_heavy": ("explosion", "car chase", "fight", "battle", "war"),
    "keyword_romance": ("love", "romance", "relationship", "wedding"),
    "keyword_scifi": ("alien", "space", "robot", "future", "dystopia", "time travel"),
    "keyword_horror_keyword": (
        "horror",
        "ghost",
        "haunted",
        "monster",
        "zombie",
        "vampire",
    ),
}

# Company names that identify major studios and each of the three studio groups.
STUDIO_NAMES = {
    "has_major_studio": (
        "Warner Bros",
        "Universal Pictures",
        "Disney",
        "Paramount",
        "20th Century",
        "Sony Pictures",
        "Columbia Pictures",
        "Marvel Studios",
        "Lucasfilm",
        "Pixar",
        "DreamWorks",
        "Lionsgate",
        "New Line Cinema",
        "Legendary",
    ),
    "is_disney": ("Disney", "Pixar", "Marvel Studios", "Lucasfilm"),
    "is_warner": ("Warner Bros", "DC", "New Line"),
    "is_universal": ("Universal Pictures", "Illumination", "Amblin"),
}

# Title words that suggest a sequel.
SEQUEL_WORDS = (
    "2",
    "3",
    "4",
    "5",
    "II",
    "III",
    "IV",
    "V",
    "Part",
    "Chapter",
    "Episode",
    "Returns",
    "Reloaded",
    "Rises",
    "Awakens",
)

# US age ratings that normalization leaves unchanged.
KNOWN_RATINGS = (*MAIN_RATINGS, "NC-17", "NR")


def _keyword_flags(
    column: str, keywords_by_flag: Mapping[str, Iterable[str]]
) -> NamedColumns:
    return {
        name: flag(contains_any_ignore_case(column, keywords))
        for name, keywords in keywords_by_flag.items()
    }


def genre_features() -> NamedColumns:
    """Return one flag per genre."""
    return _keyword_flags(
        "genres", {name: [genre] for name, genre in GENRE_COLUMNS.items()}
    )


def theme_features() -> NamedColumns:
    """Return one flag per keyword theme."""
    return _keyword_flags("keywords", THEME_KEYWORDS)


def studio_features() -> NamedColumns:
    """Return flags for production by a major studio and by each studio group."""
    return _keyword_flags("production_companies", STUDIO_NAMES)


def title_features() -> NamedColumns:
    """Return the title's length in code points, its word count and a likely-sequel flag."""
    title = col("title")
    return {
        "title_length": length(title),
        "title_word_count": word_count(title),
        "title_suggests_sequel": flag(contains_word(title, SEQUEL_WORDS)),
    }


def rating_flags(rating: Column) -> NamedColumns:
    """Return age rating flags using exact matching."""
    return {
        **{
            f"cert_{name.lower().replace('-', '')}": flag(rating == name)
            for name in MAIN_RATINGS
        },
        "is_family_friendly_cert": flag(rating.isin(*FAMILY_RATINGS)),
        "is_r_rated": flag(rating == "R"),
    }


def certification_features() -> NamedColumns:
    """Return the trimmed rating, its normalized form and its flags."""
    rating = strip_whitespace(or_default("certification", ""))
    normalized = (
        when(rating.isin(*KNOWN_RATINGS), rating)
        .when(rating == "", "Unknown")
        .otherwise("Other")
    )
    return {
        "certification": rating,
        "certification_clean": normalized,
        **rating_flags(rating),
    }
