"""Profiles, top-N lists and counts for the catalogue's directors, actors and companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    split,
    struct,
    year,
)

from reelcast.films import ACTOR_SLOTS, dated_films
from reelcast.functions.text import is_non_empty, strip_whitespace
from reelcast.operators.ranking import top_n

DIRECTOR = "director"
ACTOR = "actor"

# The film columns that credits are read from.
CREDIT_COLUMNS = tuple(
    f"{prefix}_{attribute}"
    for prefix in ("director", *(f"actor_{slot}" for slot in ACTOR_SLOTS))
    for attribute in ("name", "popularity")
)

# 2^15 registers per sketch give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def explode_credits(films: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Return one row per non-empty director or actor credit: ``role``, ``name``, ``popularity``, ``is_lead``."""

    def build_credit(role: str, prefix: str, is_lead: bool) -> Column:
        return struct(
            lit(role).alias("role"),
            col(f"{prefix}_name").alias("name"),
            col(f"{prefix}_popularity").alias("popularity"),
            lit(is_lead).alias("is_lead"),
        )

    actor_credits = (
        build_credit(ACTOR, f"actor_{slot}", is_lead=slot == 1) for slot in ACTOR_SLOTS
    )
    all_credits = array(
        build_credit(DIRECTOR, "director", is_lead=True), *actor_credits
    )
    return films.select(*passthrough_columns, inline(all_credits)).filter(
        is_non_empty(col("name"))
    )


def build_profiles(films: DataFrame) -> DataFrame:
    """Aggregate credit counts, mean popularity and mean revenue by role and name over the whole catalogue."""
    return (
        explode_credits(films, "revenue")
        .groupBy("role", "name")
        .agg(
            count("*").alias("credits"),
            count_if("is_lead").alias("lead_credits"),
            avg("popularity").alias("avg_popularity"),
            avg("revenue").alias("avg_revenue"),
        )
    )


def get_most_popular_directors(films: DataFrame, n: int = 200) -> DataFrame:
    """Return the top ``n`` directors by mean popularity.

    Means are compared at six decimal places so that floating-point error does not break ties.
    """
    directors = (
        films.filter(is_non_empty(col("director_name")))
        .groupBy("director_name")
        .agg(avg("director_popularity").alias("avg_popularity"))
    )
    ranked = top_n(
        directors, [F.round("avg_popularity", 6).desc_nulls_last(), "director_name"], n
    )
    return ranked.select("director_name", "rank", "avg_popularity")


def get_first_actors_by_name(films: DataFrame, n: int = 300) -> DataFrame:
    """Return the first ``n`` distinct billed actor names in code point order."""
    names = films.select(
        explode(array(*(f"actor_{slot}_name" for slot in ACTOR_SLOTS))).alias(
            "actor_name"
        )
    )
    return top_n(
        names.filter(is_non_empty(col("actor_name"))).distinct(), ["actor_name"], n
    )


def count_company_mentions(films: DataFrame) -> DataFrame:
    """Count mentions per company. ``production_companies`` is split on every comma, even within a name."""
    return (
        films.select(explode(split("production_companies", ",")).alias("piece"))
        .groupBy("piece")
        .count()
        .groupBy(strip_whitespace(col("piece")).alias("company"))
        .agg(F.sum("count").alias("mentions"))
        .filter(col("company") != "")
    )


def get_most_mentioned_companies(films: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` companies by mention count."""
    ranked = top_n(count_company_mentions(films), [desc("mentions"), "company"], n)
    return ranked.select("company", "rank", "mentions")


def count_people_by_year(films: DataFrame) -> DataFrame:
    """Count credits (exact) and distinct people (approximate) per role, for each release year and for 'all'.

    To avoid shuffling names, a HyperLogLog sketch is built per year and the sketches are merged for the total.
    """
    per_year = (
        explode_credits(dated_films(films), year("release_date").alias("year"))
        .groupBy("role", "year")
        .agg(
            count("*").alias("credits"),
            hll_sketch_agg("name", _HLL_LG_CONFIG_K).alias("names"),
        )
    )
    return (
        per_year.withColumn(
            "period", explode(array(format_string("%04d", "year"), lit("all")))
        )
        .groupBy("role", "period")
        .agg(
            F.sum("credits").alias("credits"),
            hll_sketch_estimate(hll_union_agg("names")).alias("people"),
        )
    )
