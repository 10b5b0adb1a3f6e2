"""Estimate the separate effects of directors and lead actors on a film's return.

A film's centred log return is modelled as a director effect plus a lead actor effect, with a ridge
penalty. There is one unknown per person, so the normal equations are solved with distributed
conjugate gradient over the collaboration graph. The Chronopoulos and Gear (1989) variant computes
all dot products at a single synchronisation point, so each iteration is one Spark action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    create_map,
    exp,
    explode,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelcast.films import has_financials
from reelcast.functions.columns import or_default
from reelcast.functions.text import is_non_empty
from reelcast.operators.joins import lookup
from reelcast.session import get_shuffle_partitions
from reelcast.sources.workspace import ScratchSpace, cached, materialize

# Maps each role to its person name column.
_ROLE_COLUMNS = {"director": "director_name", "lead": "actor_1_name"}

# The solver typically converges in about 20 iterations.
_MAX_ITERATIONS = 1000


def estimate_talent_effects(
    films: DataFrame, penalty: float = 1.0, tolerance: float = 5e-4
) -> DataFrame:
    """Return the ``film_count`` and estimated ``return_multiplier`` for each ``role`` and ``name``.

    Every effect is within ``tolerance`` of the exact solution: the system is strictly diagonally
    dominant with margin ``penalty``, so the maximum absolute residual bounds the error.
    """
    log_return = log1p("revenue") - log1p("budget")
    teams = films.filter(has_financials()).groupBy(*_ROLE_COLUMNS.values())
    teams = materialize(
        teams.agg(count("*").alias("films"), F.sum(log_return).alias("log_return")),
        "teams",
    )
    people = materialize(_aggregate_person_stats(teams), "people")
    with cached(_build_edges(teams, people)) as edges, ScratchSpace(
        films.sparkSession
    ) as scratch:
        solution = _solve_conjugate_gradient(
            people.drop("role", "name"), edges, penalty, tolerance * penalty, scratch
        )
        multipliers = solution.select(
            "person", exp("effect").alias("return_multiplier")
        )
        effects = people.join(multipliers, "person").select(
            "role", "name", "film_count", "return_multiplier"
        )
        return materialize(effects, "talent-effects")


def _aggregate_person_stats(teams: DataFrame) -> DataFrame:
    """Return each person's surrogate key, film count, total centred return and salt bucket count (``shares``)."""
    film_total, return_total = teams.agg(
        or_default(F.sum("films"), 1), or_default(F.sum("log_return"))
    ).first()
    films_per_bucket = film_total / (4 * get_shuffle_partitions(teams.sparkSession))
    members = create_map(
        *(
            part
            for role, column in _ROLE_COLUMNS.items()
            for part in (lit(role), col(column))
        )
    )
    return (
        teams.select(explode(members).alias("role", "name"), "films", "log_return")
        .filter(is_non_empty(col("name")))
        .groupBy("role", "name")
        .agg(
            F.sum("films").alias("film_count"),
            F.sum(col("log_return") - return_total / film_total * col("films")).alias(
                "residual"
            ),
            ceil(F.sum("films") / films_per_bucket).alias("shares"),
        )
        .withColumn("person", monotonically_increasing_id())
    )


def _build_edges(teams: DataFrame, people: DataFrame) -> DataFrame:
    """Build salted edges in both directions for each director-lead pair, partitioned once for all iterations."""
    for role, column in _ROLE_COLUMNS.items():
        person_keys = people.filter(col("role") == role).withColumnRenamed(
            "name", column
        )
        person_keys = person_keys.select(column, struct("person", "shares").alias(role))
        teams = lookup(
            teams,
            person_keys,
            [column],
            spread_by=list(_ROLE_COLUMNS.values()),
            how="inner",
        )

    def build_edge(src_role: str, dst_role: str) -> Column:
        partner = col(dst_role)["person"]
        salt = pmod(xxhash64(partner), col(src_role)["shares"])
        return struct(
            col(src_role)["person"].alias("person"),
            salt.alias("share"),
            partner.alias("partner"),
        )

    edges = teams.select(
        inline(array(build_edge("director", "lead"), build_edge("lead", "director"))),
        "films",
    )
    return edges.repartition(
        get_shuffle_partitions(teams.sparkSession), "person", "share"
    )


def _solve_conjugate_gradient(
    people: DataFrame,
    edges: DataFrame,
    penalty: float,
    max_residual: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradient. The ``*_image`` columns hold matrix-vector products."""
    diagonal = col("film_count") + penalty
    precond_residual = col("residual") / diagonal
    state = people.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), lit(0.0))
    )
    step_size, prev_norm = 1.0, float("inf")

    for _ in range(_MAX_ITERATIONS):
        metrics = Observation()
        observed_state = (
            state.join(
                _sum_over_partners(state, precond_residual, edges).hint("shuffle_hash"),
                "person",
                "left",
            )
            .withColumn("guess_image", col("residual") + or_default("from_partners"))
            .drop("from_partners")
            .observe(
                metrics,
                or_default(F.max(F.abs("residual"))).alias("worst"),
                F.sum(precond_residual * col("residual")).alias("norm"),
                F.sum(precond_residual * col("guess_image")).alias("curvature"),
            )
        )
        state = scratch.materialize(observed_state, "solver-state")
        scratch.clear(keep_newest=1)
        if metrics.get["worst"] <= max_residual:
            return state

        norm = metrics.get["norm"]
        beta = norm / prev_norm
        step_size = norm / (metrics.get["curvature"] - beta * norm / step_size)
        prev_norm = norm
        direction = precond_residual + beta * col("direction")
        direction_matvec = col("guess_image") + beta * col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * direction_matvec,
            }
        )
    raise RuntimeError(
        f"Talent effects did not converge in {_MAX_ITERATIONS} iterations."
    )


def _sum_over_partners(state: DataFrame, value: Column, edges: DataFrame) -> DataFrame:
    """Sum ``value`` over each person's partners, weighted by the number of films they have in common."""
    salts = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    return (
        edges.join(
            state.select("person", value.alias("value"), salts).hint("shuffle_hash"),
            ["person", "share"],
        )
        .groupBy(col("partner").alias("person"))
        .agg(F.sum(col("films") * col("value")).alias("from_partners"))
    )
