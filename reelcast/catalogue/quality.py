"""Data quality checks for raw film rows that would silently produce incorrect features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from reelcast.features.content import certification_features
from reelcast.features.talent import star_power_features
from reelcast.films import has_financials
from reelcast.functions.columns import NamedColumns
from reelcast.functions.dates import parse_strict_date
from reelcast.functions.text import is_non_empty, strip_whitespace

# Budgets below this many dollars are implausible and were most likely entered in millions.
_MIN_PLAUSIBLE_BUDGET = 1_000


def _quality_checks() -> NamedColumns:
    director = col("director_name")
    lead = col("actor_1_name")
    return {
        "unknown_amount": ~has_financials(),
        "unusable_release_date": parse_strict_date(col("release_date")).isNull(),
        "implausible_budget": col("budget").between(1, _MIN_PLAUSIBLE_BUDGET - 1),
        "unknown_runtime": col("runtime").isNull() | (col("runtime") <= 0),
        "no_director": ~is_non_empty(director),
        "no_lead": ~is_non_empty(lead),
        "padded_name": (director != strip_whitespace(director))
        | (lead != strip_whitespace(lead)),
        "lead_billed_twice": is_non_empty(lead)
        & lead.isin(col("actor_2_name"), col("actor_3_name")),
        "missing_popularity": star_power_features()["total_star_power"].isNull(),
        "unrecognised_rating": certification_features()["certification_clean"]
        == "Other",
    }


def audit_data_quality(films: DataFrame) -> DataFrame:
    """Return the count and fraction of films failing each check, with the lowest failing id as an example."""

    def aggregate_failures(check_name: str, is_invalid: Column) -> Column:
        return struct(
            lit(check_name).alias("flaw"),
            count_if(is_invalid).alias("film_count"),
            try_divide(count_if(is_invalid), count("*")).alias("share"),
            F.min(when(is_invalid, col("id"))).alias("example_id"),
        )

    check_results = array(
        *(
            aggregate_failures(name, is_invalid)
            for name, is_invalid in _quality_checks().items()
        )
    )
    return films.agg(check_results.alias("findings")).select(inline("findings"))
