"""Team ratings from scoring margins, adjusted for opponent strength.

After adding one tied game against a team with the base rating, the ratings uniquely solve

    (games + 1) * rating - sum of the opponents' ratings = base + margin

Teams not connected by games are independent, so the system decomposes into pools: leagues, or the
connected components of a very large league. Pools within a size limit are solved inside tasks,
which handles nearly all of them in a single pass. The rest are solved together, with a distributed
join per iteration. Both paths use conjugate gradients to find `edge`, the offset from the base rating.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, pmod, xxhash64

from rosterlake.functions.scoring import root_margin
from rosterlake.operators.joins import spread, union_batches
from rosterlake.operators.keys import TEAM_KEY
from rosterlake.operators.lineups import select_root_side
from rosterlake.operators.networks import connected_components
from rosterlake.session import materialize, make_iteration_materializer

_SOLUTION_SCHEMA = "league_id string, roster_id bigint, edge double"
_MAX_ITERATIONS = 1000
_PAIRINGS_PER_BLOCK = 20_000


def power_ratings(
    games: DataFrame,
    base: float = 100.0,
    direct_limit: int = 100_000,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each team's game count, total margin and rating, accurate to within `tolerance`.

    A pool is solved in a single task if it has at most `direct_limit` (team, opponent) pairings.
    """
    pairings = materialize(
        select_root_side(games)
        .groupBy(*TEAM_KEY, col("roster_id_challenger").alias("opponent"))
        .agg(count("*").alias("games"), F.sum(root_margin()).alias("margin"))
    )
    unsolved = pairings.withColumn("margin", col("margin").cast("double"))
    solutions = []
    for assign_pools in (_pool_by_league, _pool_by_component):
        pooled = assign_pools(unsolved)
        oversized = materialize(
            pooled.groupBy("pool").count().where(col("count") > direct_limit)
        )
        solutions.append(
            _solve_in_tasks(pooled.join(oversized, "pool", "left_anti"), tolerance)
        )
        if oversized.isEmpty():
            break
        unsolved = materialize(pooled.join(oversized, "pool", "left_semi").drop("pool"))
    else:
        solutions.append(_solve_iteratively(unsolved, tolerance))
    ratings = _aggregate_by_team(pairings).join(union_batches(solutions), TEAM_KEY)
    return ratings.withColumn("rating", base + col("edge")).drop("edge")


def _aggregate_by_team(pairings: DataFrame) -> DataFrame:
    return pairings.groupBy(TEAM_KEY).agg(
        *[F.sum(name).alias(name) for name in ("games", "margin")]
    )


def _pool_by_league(pairings: DataFrame) -> DataFrame:
    return pairings.withColumn("pool", col("league_id"))


def _pool_by_component(pairings: DataFrame) -> DataFrame:
    team, opponent = (
        concat_ws("/", "league_id", id_col) for id_col in ("roster_id", "opponent")
    )
    components = connected_components(
        pairings.select(team.alias("a"), opponent.alias("b"))
    )
    labelled = pairings.join(components, team == col("node"))
    return materialize(
        labelled.select(*pairings.columns, col("component").alias("pool"))
    )


def _solve_in_tasks(pairings: DataFrame, tolerance: float) -> DataFrame:
    """Solve pools in blocks, since the overhead of a UDF call per league would dominate."""

    # Nested so that it is serialized by value and executors don't need this package.
    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        teams = block.groupby(TEAM_KEY)[["games", "margin"]].sum()
        team_idx, opponent_idx = (
            teams.index.get_indexer(
                pd.MultiIndex.from_frame(block[["league_id", id_col]])
            )
            for id_col in ("roster_id", "opponent")
        )
        games = block["games"].to_numpy()
        diagonal = teams["games"].to_numpy() + 1
        residual = direction = teams["margin"].to_numpy()
        solution = np.zeros(len(teams))
        for _ in range(_MAX_ITERATIONS):
            if np.abs(residual).max() <= tolerance:
                return teams.index.to_frame(index=False).assign(edge=solution)
            matvec = diagonal * direction - np.bincount(
                team_idx, games * direction[opponent_idx]
            )
            residual_sq = np.sum(residual**2)
            step = residual_sq / np.sum(direction * matvec)
            solution = solution + step * direction
            residual = residual - step * matvec
            direction = residual + np.sum(residual**2) / residual_sq * direction
        raise ArithmeticError(
            f"ratings are not within {tolerance} after {_MAX_ITERATIONS} steps"
        )

    num_blocks = pairings.count() // _PAIRINGS_PER_BLOCK + 1
    batched = pairings.withColumn("block", pmod(xxhash64("pool"), num_blocks)).drop(
        "pool"
    )
    return (
        spread(batched, "block")
        .groupBy("block")
        .applyInPandas(solve_block, _SOLUTION_SCHEMA)
    )


def _solve_iteratively(pairings: DataFrame, tolerance: float) -> DataFrame:
    """Solve by distributed conjugate gradients. The largest residual bounds each rating's error."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    state = _aggregate_by_team(pairings).select(
        *TEAM_KEY,
        "games",
        lit(0.0).alias("edge"),
        col("margin").alias("residual"),
        col("margin").alias("direction"),
    )
    materialize_state = make_iteration_materializer(pairings.sparkSession)
    for _ in range(_MAX_ITERATIONS):
        state = materialize_state(_with_matrix_vector_product(state, pairings))
        max_residual, residual_sq, curvature, cross_term, matvec_sq = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual * residual),
            F.sum(direction * matvec),
            F.sum(residual * matvec),
            F.sum(matvec * matvec),
        ).first()
        if max_residual <= tolerance:
            return state.select(*TEAM_KEY, "edge")
        step = residual_sq / curvature
        next_residual_sq = max(
            residual_sq - 2 * step * cross_term + step**2 * matvec_sq, 0.0
        )
        next_residual = residual - step * matvec
        state = state.withColumns(
            {
                "edge": col("edge") + step * direction,
                "residual": next_residual,
                "direction": next_residual + next_residual_sq / residual_sq * direction,
            }
        )
    raise ArithmeticError(
        f"ratings are not within {tolerance} after {_MAX_ITERATIONS} steps"
    )


def _with_matrix_vector_product(state: DataFrame, pairings: DataFrame) -> DataFrame:
    """Set `image` to the product of the coefficient matrix and `direction`."""
    opponents = state.select(
        "league_id", col("roster_id").alias("opponent"), "direction"
    )
    opponent_sums = (
        pairings.join(opponents, ["league_id", "opponent"])
        .groupBy(TEAM_KEY)
        .agg(F.sum(col("games") * col("direction")).alias("pull"))
    )
    matvec = (col("games") + 1) * col("direction") - col("pull")
    return state.join(opponent_sums, TEAM_KEY).withColumn("image", matvec).drop("pull")
