"""Input schema definitions and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_type(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type with the given nullable fields."""
    return ArrayType(struct_type(**fields))


LISTING = struct_type(
    id=LONG,
    title=STRING,
    popularity=DOUBLE,
    vote_count=LONG,
    original_language=STRING,
    adult=BOOLEAN,
    video=BOOLEAN,
    release_date=DATE,
    runtime=INT,
    revenue=LONG,
)

FETCH = struct_type(
    fetch_id=LONG, film_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)

# The id is only checked for nulls and the collection for emptiness, so both are loosely typed.
DOCUMENT = struct_type(
    id=STRING,
    title=STRING,
    budget=LONG,
    revenue=LONG,
    runtime=INT,
    release_date=STRING,
    vote_average=DOUBLE,
    vote_count=LONG,
    popularity=DOUBLE,
    original_language=STRING,
    tagline=STRING,
    homepage=STRING,
    overview=STRING,
    belongs_to_collection=MapType(STRING, STRING),
    genres=records(name=STRING),
    production_companies=records(name=STRING),
    keywords=struct_type(keywords=records(name=STRING)),
    credits=struct_type(
        cast=records(name=STRING, popularity=DOUBLE),
        crew=records(name=STRING, popularity=DOUBLE, department=STRING, job=STRING),
    ),
    release_dates=struct_type(
        results=records(
            iso_3166_1=STRING, release_dates=records(type=INT, certification=STRING)
        )
    ),
    videos=struct_type(results=records(type=STRING, published_at=STRING)),
    external_ids=struct_type(
        imdb_id=STRING, facebook_id=STRING, instagram_id=STRING, twitter_id=STRING
    ),
    translations=struct_type(translations=records(iso_639_1=STRING)),
    production_countries=records(iso_3166_1=STRING),
    spoken_languages=records(iso_639_1=STRING),
)

FILM = struct_type(
    id=LONG,
    title=STRING,
    budget=LONG,
    revenue=LONG,
    runtime=INT,
    release_date=STRING,
    vote_average=DOUBLE,
    vote_count=LONG,
    popularity=DOUBLE,
    original_language=STRING,
    genres=STRING,
    num_genres=INT,
    num_production_companies=INT,
    production_companies=STRING,
    is_franchise=INT,
    director_name=STRING,
    director_popularity=DOUBLE,
    num_cast=INT,
    actor_1_name=STRING,
    actor_1_popularity=DOUBLE,
    actor_2_name=STRING,
    actor_2_popularity=DOUBLE,
    actor_3_name=STRING,
    actor_3_popularity=DOUBLE,
    keywords=STRING,
    num_keywords=INT,
    certification=STRING,
    num_release_countries=INT,
    num_videos=INT,
    num_trailers=INT,
    num_teasers=INT,
    days_trailer_before_release=INT,
    imdb_id=STRING,
    has_imdb=INT,
    has_facebook=INT,
    has_instagram=INT,
    has_twitter=INT,
    social_media_presence=INT,
    num_translations=INT,
    num_production_countries=INT,
    is_us_production=INT,
    num_spoken_languages=INT,
    is_english=INT,
    num_writers=INT,
    num_producers=INT,
    num_exec_producers=INT,
    writer_popularity=DOUBLE,
    producer_popularity=DOUBLE,
    composer_name=STRING,
    composer_popularity=DOUBLE,
    cinematographer_popularity=DOUBLE,
    has_tagline=INT,
    tagline_length=INT,
    has_homepage=INT,
    overview_length=INT,
)

FILM_UPDATE = StructType([*struct_type(update_id=LONG, collected_at=TIMESTAMP), *FILM])

CSV_RECORD = struct_type(record_id=LONG, file_name=STRING, csv_text=STRING)

SCENARIO = struct_type(
    scenario_id=LONG,
    submitted_at=TIMESTAMP,
    title=STRING,
    budget=LONG,
    runtime=INT,
    genres=ArrayType(STRING),
    certification=STRING,
    is_franchise=INT,
    release_date=DATE,
    director=STRING,
    actors=ArrayType(STRING),
    studios=ArrayType(STRING),
    num_trailers=INT,
    marketing_lead_days=INT,
    social_media=INT,
    international_reach=INT,
    release_countries=INT,
    composer_popularity=DOUBLE,
)

MODEL_COLUMN = struct_type(
    column_id=LONG, model_version=STRING, ordinal=INT, feature=STRING
)


class SchemaError(ValueError):
    """Raised when required columns are missing or have the wrong data type."""


def enforce_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select the schema's columns from ``df`` in order, or raise SchemaError listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{label}: {'; '.join(mismatches)}")
    return df.select(*schema.names)
