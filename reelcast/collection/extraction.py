"""Flatten nested film documents into the columns of the raw film table.

Documents are parsed and flattened map-side. Only the flattened rows, about a tenth of the size and
already deduplicated by film within each partition, are shuffled to find each film's latest record.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    datediff,
    get,
    length,
    size,
    transform,
)

from reelcast import schemas
from reelcast.films import ACTOR_SLOTS
from reelcast.functions.columns import (
    NamedColumns,
    flag,
    alias_columns,
    or_default,
    row_sum,
)
from reelcast.functions.dates import iso_time, parse_strict_date, utc_day
from reelcast.functions.lists import count_entries, first_entry, has_entry, join_entries
from reelcast.functions.text import is_non_empty
from reelcast.operators.ranking import get_latest_per_key
from reelcast.sources.documents import (
    FETCH_ORDER,
    HTTP_OK,
    failure_reason,
    with_document,
)

# Release type codes for limited and general theatrical releases.
CINEMA_RELEASE_TYPES = (2, 3)


class Extractor(NamedTuple):
    """A function that builds flat columns, paired with the top-level document fields it requires."""

    columns: Callable[[Column], NamedColumns]
    members: tuple[str, ...]


def _extractor(
    *required_fields: str,
) -> Callable[[Callable[[Column], NamedColumns]], Extractor]:
    return lambda extract_fn: Extractor(extract_fn, required_fields)


@_extractor(
    "title",
    "budget",
    "revenue",
    "runtime",
    "release_date",
    "vote_average",
    "vote_count",
    "popularity",
    "original_language",
    "belongs_to_collection",
    "tagline",
    "homepage",
    "overview",
)
def basics(document: Column) -> NamedColumns:
    """Extract scalar fields, the franchise flag, and presence flags and lengths for marketing text."""
    passthrough_fields = (
        "runtime",
        "release_date",
        "vote_average",
        "vote_count",
        "popularity",
        "original_language",
    )
    return {
        "title": document["title"],
        "budget": or_default(document["budget"]),
        "revenue": or_default(document["revenue"]),
        **{name: document[name] for name in passthrough_fields},
        "is_franchise": flag(size(document["belongs_to_collection"]) > 0),
        "has_tagline": flag(is_non_empty(document["tagline"])),
        "tagline_length": or_default(length(document["tagline"])),
        "has_homepage": flag(is_non_empty(document["homepage"])),
        "overview_length": or_default(length(document["overview"])),
    }


@_extractor("genres", "production_companies", "keywords")
def name_lists(document: Column) -> NamedColumns:
    """Extract all genres, the first 3 companies and the first 10 keywords as delimited strings, with total counts."""
    genres = document["genres"]
    companies = document["production_companies"]
    keywords = document["keywords"]["keywords"]
    return {
        "genres": join_entries(genres["name"]),
        "num_genres": count_entries(genres),
        "production_companies": join_entries(companies["name"], first=3),
        "num_production_companies": count_entries(companies),
        "keywords": join_entries(keywords["name"], first=10),
        "num_keywords": count_entries(keywords),
    }


@_extractor("credits")
def director_and_cast(document: Column) -> NamedColumns:
    """Extract the first director, the cast size and the three top-billed actors."""
    cast = document["credits"]["cast"]
    columns = {
        **_person_columns("director", _first_crew_member(document, "Director")),
        "num_cast": count_entries(cast),
    }
    for slot in ACTOR_SLOTS:
        columns |= _person_columns(f"actor_{slot}", get(cast, slot - 1))
    return columns


@_extractor("credits")
def crew(document: Column) -> NamedColumns:
    """Extract writer and producer counts, the composer and the popularity of key crew members."""
    members = document["credits"]["crew"]
    writers = F.filter(members, lambda member: member["department"] == "Writing")
    producers = F.filter(members, lambda member: member["job"] == "Producer")
    cinematographer = _first_crew_member(document, "Director of Photography")
    return {
        "num_writers": count_entries(writers),
        "num_producers": count_entries(producers),
        "num_exec_producers": count_entries(
            members, lambda member: member["job"] == "Executive Producer"
        ),
        "writer_popularity": _max_popularity(writers),
        "producer_popularity": _max_popularity(producers),
        **_person_columns(
            "composer", _first_crew_member(document, "Original Music Composer", "Music")
        ),
        "cinematographer_popularity": or_default(cinematographer["popularity"]),
    }


def _first_crew_member(document: Column, *jobs: str) -> Column:
    return first_entry(
        document["credits"]["crew"], lambda member: member["job"].isin(*jobs)
    )


def _person_columns(role: str, credit: Column) -> NamedColumns:
    return {
        f"{role}_name": credit["name"],
        f"{role}_popularity": or_default(credit["popularity"]),
    }


def _max_popularity(people: Column) -> Column:
    return or_default(
        array_max(transform(people, lambda person: or_default(person["popularity"])))
    )


@_extractor("release_dates")
def us_certification(document: Column) -> NamedColumns:
    """Extract the first US theatrical release's rating or, if there is no such release, the first non-empty US rating."""
    countries = document["release_dates"]["results"]
    us_releases = first_entry(countries, lambda country: country["iso_3166_1"] == "US")[
        "release_dates"
    ]
    selected_release = coalesce(
        first_entry(
            us_releases, lambda release: release["type"].isin(*CINEMA_RELEASE_TYPES)
        ),
        first_entry(
            us_releases, lambda release: is_non_empty(release["certification"])
        ),
    )
    return {
        "certification": or_default(selected_release["certification"], ""),
        "num_release_countries": count_entries(countries),
    }


@_extractor("videos", "release_date")
def trailer_timing(document: Column) -> NamedColumns:
    """Extract video counts and the number of days from the first trailer or teaser to the release."""
    videos = document["videos"]["results"]
    previews = F.filter(videos, lambda video: video["type"].isin("Trailer", "Teaser"))
    first_preview_date = utc_day(
        array_min(transform(previews["published_at"], iso_time))
    )
    return {
        "num_videos": count_entries(videos),
        "num_trailers": count_entries(videos, lambda video: video["type"] == "Trailer"),
        "num_teasers": count_entries(videos, lambda video: video["type"] == "Teaser"),
        "days_trailer_before_release": datediff(
            parse_strict_date(document["release_date"]), first_preview_date
        ),
    }


@_extractor("external_ids", "translations", "production_countries", "spoken_languages")
def reach(document: Column) -> NamedColumns:
    """Extract external id, social media, translation, production country and language columns."""
    ids = document["external_ids"]
    social_flags = {
        f"has_{site}": flag(is_non_empty(ids[f"{site}_id"]))
        for site in ("facebook", "instagram", "twitter")
    }
    countries = document["production_countries"]
    languages = document["spoken_languages"]
    return {
        "imdb_id": ids["imdb_id"],
        "has_imdb": flag(is_non_empty(ids["imdb_id"])),
        **social_flags,
        "social_media_presence": row_sum(social_flags.values()),
        "num_translations": count_entries(document["translations"]["translations"]),
        "num_production_countries": count_entries(countries),
        "is_us_production": flag(has_entry(countries["iso_3166_1"], "US")),
        "num_spoken_languages": count_entries(languages),
        "is_english": flag(has_entry(languages["iso_639_1"], "en")),
    }


ALL_EXTRACTORS = (
    basics,
    name_lists,
    director_and_cast,
    crew,
    us_certification,
    trailer_timing,
    reach,
)


def validate_and_extract(fetches: DataFrame, *extractors: Extractor) -> DataFrame:
    """Replace each fetch's body with the extracted columns and set a failure ``reason`` if it has no valid document."""
    required_fields = {field for extractor in extractors for field in extractor.members}
    columns = [
        column
        for extractor in extractors
        for column in alias_columns(extractor.columns(col("document")))
    ]
    return (
        with_document(fetches, required_fields)
        .select("*", failure_reason().alias("reason"), *columns)
        .drop("document")
    )


def get_successful_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return the rows of :func:`validate_and_extract` that have a valid document, renaming ``film_id`` to ``id``."""
    return (
        validated_fetches.filter(col("reason").isNull())
        .drop("reason", "http_status")
        .withColumnRenamed("film_id", "id")
    )


def get_failed_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return the deduplicated failed fetches without the film columns."""
    return (
        validated_fetches.filter(col("reason").isNotNull())
        .drop(*schemas.FILM.names)
        .distinct()
    )


def get_latest_successful_fetches(validated_fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each film, even if a later fetch failed."""
    return get_latest_per_key(
        get_successful_fetches(validated_fetches), ["id"], FETCH_ORDER
    ).drop(*FETCH_ORDER)


def extract_latest(fetches: DataFrame, *extractors: Extractor) -> DataFrame:
    """Return the extracted columns from each film's latest valid document."""
    return get_latest_successful_fetches(
        validate_and_extract(fetches.filter(col("http_status") == HTTP_OK), *extractors)
    )


def flatten_documents(fetches: DataFrame) -> DataFrame:
    """Build the raw film table from all films that have a valid document."""
    return extract_latest(fetches, *ALL_EXTRACTORS).select(*schemas.FILM.names)
