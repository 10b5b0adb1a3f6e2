"""Scenario deduplication, input validation and scoring eligibility checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, lit, size, year

from reelcast.films import GENRES, MAIN_RATINGS
from reelcast.functions.columns import or_default
from reelcast.functions.lists import matching_rule_codes


def deduplicate_scenarios(scenarios: DataFrame) -> DataFrame:
    """Deduplicate by ``scenario_id``. Rows with the same id are copies of a single submission."""
    return scenarios.dropDuplicates(["scenario_id"])


def is_scorable() -> Column:
    """Return a predicate for scenarios with a positive budget, which is required to compute ROI."""
    return or_default(col("budget") > 0, False)


def get_unscorable_scenarios(scenarios: DataFrame) -> DataFrame:
    """Return the scenarios that cannot be scored, with a ``reason`` column."""
    return scenarios.filter(~is_scorable()).withColumn(
        "reason", lit("budget_not_above_zero")
    )


def with_validation_results(scenarios: DataFrame) -> DataFrame:
    """Add ``problems`` (the columns that violate the planning form's constraints) and ``is_valid``.

    Optional fields may be null.
    """
    rules = {
        "budget": col("budget").between(1_000_000, 400_000_000),
        "runtime": col("runtime").between(80, 200),
        "genres": forall(
            "genres", lambda genre: or_default(genre.isin(*GENRES), False)
        ),
        "certification": or_default(col("certification").isin(*MAIN_RATINGS), False),
        "release_date": year("release_date").between(2025, 2030),
        "num_trailers": col("num_trailers").between(0, 5),
        "marketing_lead_days": col("marketing_lead_days").between(0, 365),
        "social_media": col("social_media").between(0, 3),
        "international_reach": col("international_reach").between(0, 50),
        "release_countries": col("release_countries").between(1, 50),
    }
    violations = matching_rule_codes(
        {name: ~condition for name, condition in rules.items()}
    )
    return scenarios.withColumn("problems", violations).withColumn(
        "is_valid", size("problems") == 0
    )
