"""Parse film detail documents from API responses, many of which are errors, truncated or not JSON."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    from_json,
    get,
    get_json_object,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from reelcast import schemas

HTTP_OK = 200

# Sort columns that order a film's fetches from oldest to latest.
FETCH_ORDER = ("fetched_at", "fetch_id")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The field name is random so that a response body cannot spoof the envelope that wraps it.
_END_SENTINEL = f"seal_{uuid.uuid4().hex}"


def with_document(fetches: DataFrame, field_names: Iterable[str] = ()) -> DataFrame:
    """Replace ``body`` with a ``document`` struct, parsing only ``id`` and the fields in ``field_names``.

    The document is null unless the status is 200 and the body is exactly one well-formed JSON
    object with an id. A field with an unexpected type is parsed as null.
    """
    parsed = col("_parsed")
    document, sentinel = (get(parsed[_END_SENTINEL], index) for index in (0, 1))
    # Spark flags both type mismatches and syntax errors as corrupt records. Parsing only the id distinguishes them.
    is_well_formed = (
        parsed["unreadable"].isNull() | _parse_body(())["unreadable"].isNull()
    )
    is_usable = sentinel[_END_SENTINEL] & document["id"].isNotNull()
    document_array = when(
        is_usable, when(is_well_formed, F.slice(parsed[_END_SENTINEL], 1, 1))
    )
    return (
        fetches.withColumn(
            "_parsed", when(col("http_status") == HTTP_OK, _parse_body(field_names))
        )
        # The generator blocks predicate pushdown, which would make downstream filters parse the JSON again.
        .withColumn("document", explode_outer(document_array)).drop("_parsed", "body")
    )


def _parse_body(field_names: Iterable[str]) -> Column:
    """Wrap the body in an envelope and parse it, since ``from_json`` alone ignores trailing content.

    The body is exactly one JSON value if the end sentinel is the second element of the envelope's array.
    """
    selected_fields = {"id", *field_names}
    document_schema = StructType(
        [field for field in schemas.DOCUMENT if field.name in selected_fields]
    ).add(_END_SENTINEL, schemas.BOOLEAN)
    envelope_schema = schemas.struct_type(
        **{_END_SENTINEL: ArrayType(document_schema)}, unreadable=schemas.STRING
    )
    wrapped_body = concat(
        lit(f'{{"{_END_SENTINEL}":['), "body", lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    return from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS)


def get_valid_documents(fetches: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Return film ``id``, ``fetched_at``, ``fetch_id`` and ``document`` for fetches with a valid document."""
    parsed_df = with_document(
        fetches.filter(col("http_status") == HTTP_OK), field_names
    )
    valid_df = parsed_df.filter(col("document").isNotNull())
    return valid_df.select(col("film_id").alias("id"), *FETCH_ORDER, "document")


def failure_reason() -> Column:
    """Return the failure reason for a row from :func:`with_document`, or null if it has a document."""
    return (
        when(col("http_status").isNull(), "timeout")
        .when(col("http_status") != HTTP_OK, "http_error")
        .when(col("document").isNull(), "bad_document")
    )


def read_document_files(
    spark: SparkSession, path: str, *, one_per_line: bool = False
) -> DataFrame:
    """Read a directory of JSON files as successful fetch records with an extra ``file_path`` column.

    ``fetched_at`` is the file's modification time. ``film_id`` is extracted from the document, so
    a record without a numeric id is treated as an invalid document.
    """
    raw_df = spark.read.text(path, wholetext=not one_per_line, recursiveFileLookup=True)
    film_id = get_json_object("value", "$.id").try_cast("bigint")
    return raw_df.select(
        xxhash64("_metadata.file_path", "value").alias("fetch_id"),
        film_id.alias("film_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        when(film_id.isNotNull(), col("value")).alias("body"),
        col("_metadata.file_path"),
    )
