"""Select candidate films to fetch from the catalogue.

Four strategies are combined so that the dataset covers low- and high-revenue films across many years.
The catalogue is paginated, so each strategy's limit is specified in pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
    year,
)

from reelcast.operators.ranking import distinct_top_n_candidates, top_n, top_n_per_group

PAGE_SIZE = 20
POPULARITY_PAGES = 20
STRATEGIES = (1, 2, 3, 4)


def _filter_eligible(listings: DataFrame, min_votes: int) -> DataFrame:
    return listings.filter(
        (col("original_language") == "en")
        & ~col("adult").eqNullSafe(True)
        & (col("vote_count") >= min_votes)
    )


def select_most_popular(
    listings: DataFrame, pages: int = POPULARITY_PAGES
) -> DataFrame:
    """Select the most popular films, excluding video releases (strategy 1)."""
    films = _filter_eligible(listings, min_votes=50).filter(
        ~col("video").eqNullSafe(True)
    )
    return _select_top_pages(films, "popularity", pages, descending=True)


def select_most_voted_per_year(
    listings: DataFrame, pages: int = 7, first_year: int = 2010, last_year: int = 2024
) -> DataFrame:
    """Select the films with the most votes in each release year (strategy 2)."""
    films = (
        _filter_eligible(listings, min_votes=30)
        .filter(
            col("release_date").between(f"{first_year}-01-01", f"{last_year}-12-31")
        )
        .select("id", year("release_date").alias("release_year"), "title", "vote_count")
    )
    group_by = ["release_year"]
    order_by = [desc("vote_count"), "id"]
    n = pages * PAGE_SIZE
    ranked = top_n_per_group(
        distinct_top_n_candidates(films, group_by, order_by, n), group_by, order_by, n
    )
    return ranked.select("id", "release_year", "rank", "title", "vote_count")


def select_lowest_revenue(listings: DataFrame, pages: int = 14) -> DataFrame:
    """Select likely flops: the lowest-revenue recent feature films that meet the vote threshold (strategy 3)."""
    films = _filter_eligible(listings, min_votes=100)
    films = films.filter((col("release_date") >= "2005-01-01") & (col("runtime") >= 70))
    return _select_top_pages(films, "revenue", pages, descending=False)


def select_highest_revenue(listings: DataFrame, pages: int = 19) -> DataFrame:
    """Select blockbusters: the highest-revenue films that meet the vote threshold (strategy 4)."""
    return _select_top_pages(
        _filter_eligible(listings, min_votes=100), "revenue", pages, descending=True
    )


def _select_top_pages(
    films: DataFrame, sort_column: str, pages: int, *, descending: bool
) -> DataFrame:
    sort_direction = desc_nulls_last if descending else asc_nulls_last
    order_by = [sort_direction(sort_column), "id"]
    n = pages * PAGE_SIZE
    candidates = distinct_top_n_candidates(
        films.select("id", "title", sort_column), [], order_by, n
    )
    return top_n(candidates, order_by, n).select("id", "rank", "title", sort_column)


def choose_candidates(
    listings: DataFrame, popularity_pages: int = POPULARITY_PAGES
) -> DataFrame:
    """Union the four strategies' results in order and deduplicate by ``id``, keeping the first occurrence.

    Returns ``id``, ``strategy`` and ``fetch_order``. The page limits bound the result size, so it is
    safe to assign row numbers in a single partition and to broadcast the result.
    """
    sort_key = struct(lit(0).alias("release_year"), "rank").alias("place")
    selections = (
        select_most_popular(listings, popularity_pages).select("id", sort_key),
        select_most_voted_per_year(listings).select(
            "id", struct("release_year", "rank").alias("place")
        ),
        select_lowest_revenue(listings).select("id", sort_key),
        select_highest_revenue(listings).select("id", sort_key),
    )
    labelled = (
        films.withColumn("strategy", lit(strategy))
        for strategy, films in zip(STRATEGIES, selections)
    )
    return (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("id")
        .agg(F.min(struct("strategy", "place")).alias("first"))
        .select(
            "id",
            "first.strategy",
            row_number().over(Window.orderBy("first")).alias("fetch_order"),
        )
    )
