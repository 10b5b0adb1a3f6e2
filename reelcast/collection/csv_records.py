"""Parse raw CSV records into the film schema and classify validation failures.

Spark's CSV functions are permissive: they accept unclosed quotes and parse ``1,5`` as a number.
That would produce plausible but incorrect rows, so structure and values are validated explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, regexp_extract_all, when
from pyspark.sql.types import StructField

from reelcast import schemas
from reelcast.sources.csv_files import ANY_FIELD

OK = "ok"
REQUIRED_COLUMNS = ("id", "budget", "revenue")

_INTEGER_PATTERN = r"[+-]?+\d++(?:\.0*+)?+"
_FLOAT_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_records(records: DataFrame) -> DataFrame:
    """Drop header rows and parse the remaining records, adding a validation ``status`` and the film columns.

    The status is 'bad_shape' for malformed quoting or an incorrect field count, 'bad_value' for a
    missing id, budget or revenue or a number that is invalid for its type, and 'ok' otherwise.
    The film columns are null unless the status is 'ok'.
    """
    text = col("csv_text")
    has_valid_formats = text.rlike(
        rf"\A{','.join(map(_get_field_pattern, schemas.FILM))}\z"
    )
    has_valid_structure = text.rlike(
        rf"\A{ANY_FIELD}(?:,{ANY_FIELD}){{{len(schemas.FILM) - 1}}}\z"
    )
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({ANY_FIELD}),"))

    cast_exprs = (
        f"{_build_cast_sql(f'_fields[{i}]', field)} AS {field.name}"
        for i, field in enumerate(schemas.FILM)
    )
    range_checks = (
        f"""({field.name} IS NOT NULL OR _fields[{i}] IN ('', '""'))"""
        for i, field in enumerate(schemas.FILM)
        if field.dataType != schemas.STRING
    )
    status = (
        when(expr(" AND ".join(range_checks)), OK)
        .when(has_valid_structure, "bad_value")
        .otherwise("bad_shape")
    )
    output_exprs = (
        f"if(status = '{OK}', {name}, NULL) AS {name}" for name in schemas.FILM.names
    )
    return (
        records.filter(~text.startswith("id,"))
        .withColumn("_fields", when(has_valid_formats, fields))
        .selectExpr("*", *cast_exprs)
        .withColumn("status", status)
        .selectExpr(*schemas.CSV_RECORD.names, "status", *output_exprs)
    )


def _get_field_pattern(field: StructField) -> str:
    """Return a regex matching the valid CSV representations of ``field``."""
    if field.dataType == schemas.STRING:
        return ANY_FIELD
    pattern = _FLOAT_PATTERN if field.dataType == schemas.DOUBLE else _INTEGER_PATTERN
    alternatives = (
        [pattern, f'"{pattern}"']
        if field.name in REQUIRED_COLUMNS
        else [pattern, f'"{pattern}"', '""', ""]
    )
    return f"(?:{'|'.join(alternatives)})"


def _build_cast_sql(raw_expr: str, field: StructField) -> str:
    """Build SQL that unquotes and casts a well-formed field, yielding null if it is empty or out of range."""
    if field.dataType == schemas.STRING:
        unquoted = (
            f"""replace(substr({raw_expr}, 2, length({raw_expr}) - 2), '""', '"')"""
        )
        value = f"""if(startswith({raw_expr}, '"'), {unquoted}, {raw_expr})"""
    elif field.dataType == schemas.DOUBLE:
        number = f"""double(btrim({raw_expr}, '"'))"""
        value = f"if(abs({number}) < double('inf'), {number}, NULL)"
    else:
        value = f"""try_cast(substring_index(btrim({raw_expr}, '"'), '.', 1) AS {field.dataType.simpleString()})"""
    return f"""if({raw_expr} IN ('', '""'), NULL, {value})"""
