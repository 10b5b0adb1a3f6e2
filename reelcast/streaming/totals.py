"""Incrementally maintain aggregates over the current films from a stream of film updates.

An update replaces a film, which a streaming aggregation cannot express. Each micro-batch therefore
retracts the old versions' contributions from the stored totals and adds those of the new versions.
Only the batch's films and the affected groups are shuffled and written. There is no limit on lateness.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reelcast.catalogue.people import CREDIT_COLUMNS, explode_credits
from reelcast.catalogue.updates import (
    UPDATE_ORDER,
    to_initial_versions,
    get_latest_updates,
)
from reelcast.features.competition import month_start
from reelcast.films import is_blockbuster, filter_usable_films
from reelcast.functions.columns import flag, safe_mean, or_default
from reelcast.sources.keyed_table import KeyedTable, filter_newer_rows
from reelcast.sources.workspace import cached
from reelcast.streaming.runner import start


@dataclass(frozen=True)
class FilmTotals:
    """Film contributions summed by ``key`` and stored in ``<output>/<name>``.

    ``shares`` maps films to contribution rows of key and measure columns, and may read ``film_columns``.
    Measures are integers or decimals, so retracting a contribution is exact. A group is deleted when
    its ``size`` measure drops to 0.
    """

    name: str
    film_columns: tuple[str, ...]
    shares: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    size: str

    def table(self, spark: SparkSession, output: str) -> KeyedTable:
        """Return the table that stores the totals."""
        return KeyedTable(spark, f"{output}/{self.name}", self.key)

    def maintain(
        self,
        films: DataFrame,
        updates: DataFrame,
        output: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Initialize the totals from ``films`` if needed, then apply the ``updates`` stream."""
        spark = films.sparkSession
        films = to_initial_versions(films.select("id", *self.film_columns))
        totals = self.table(spark, output)
        if not totals.exists():
            totals.replace(self._summed(self.shares(films)))
        counted_films = KeyedTable(spark, f"{output}/counted_films", ["id"])
        if not counted_films.exists():
            counted_films.replace(films)
        return start(
            updates.select(*films.columns),
            partial(self._apply, counted_films, totals),
            output,
            interval,
        )

    def _apply(
        self,
        counted_films: KeyedTable,
        totals: KeyedTable,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        with (
            cached(get_latest_updates(batch_df)) as latest_updates,
            cached(counted_films.lookup(latest_updates)) as current_versions,
            cached(
                filter_newer_rows(
                    latest_updates, current_versions, ["id"], UPDATE_ORDER
                )
            ) as new_versions,
        ):
            # Write the totals first, recording the batch ID. If the job fails between the two writes,
            # the replay skips the totals and still finds the same updates to upsert into counted_films.
            if not totals.has_batch(batch_id):
                old_versions = current_versions.join(new_versions, "id", "left_semi")
                self._shift(
                    totals,
                    self.shares(old_versions),
                    self.shares(new_versions),
                    batch_id,
                )
            counted_films.merge(new_versions)

    def _shift(
        self,
        totals: KeyedTable,
        retractions: DataFrame,
        additions: DataFrame,
        batch_id: int,
    ) -> None:
        negated = retractions.withColumns(
            {name: -col(name) for name in retractions.columns if name not in self.key}
        )
        with cached(self._summed(additions.unionByName(negated))) as deltas:
            updated_totals = self._summed(totals.lookup(deltas).unionByName(deltas))
            totals.merge(
                updated_totals, delete_if=col(self.size) == 0, batch_id=batch_id
            )

    def _summed(self, contributions: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in contributions.columns
            if name not in self.key
        )
        return contributions.groupBy(*self.key).agg(*sums)


def _month_contributions(films: DataFrame) -> DataFrame:
    return filter_usable_films(films).select(
        month_start().alias("month_start"),
        lit(1).alias("film_count"),
        flag(is_blockbuster()).alias("blockbusters"),
    )


def _credit_contributions(films: DataFrame) -> DataFrame:
    return explode_credits(films, "revenue").select(
        "role",
        "name",
        lit(1).alias("credits"),
        flag(col("popularity").isNotNull()).alias("rated_credits"),
        or_default("popularity").cast("decimal(38,15)").alias("total_popularity"),
        col("revenue").cast("decimal(38,0)").alias("total_revenue"),
    )


MONTH_COUNTS = FilmTotals(
    name="months",
    film_columns=("budget", "revenue", "release_date"),
    shares=_month_contributions,
    key=("month_start",),
    size="film_count",
)
PERSON_TOTALS = FilmTotals(
    name="people",
    film_columns=("revenue", *CREDIT_COLUMNS),
    shares=_credit_contributions,
    key=("role", "name"),
    size="credits",
)


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Return credit count, mean popularity and mean revenue per role and name from the stored ``PERSON_TOTALS``."""
    return (
        PERSON_TOTALS.table(spark, output)
        .read()
        .select(
            "role",
            "name",
            "credits",
            safe_mean(col("total_popularity"), col("rated_credits")).alias(
                "avg_popularity"
            ),
            safe_mean(col("total_revenue"), col("credits")).alias("avg_revenue"),
        )
    )
