"""Approximate aggregations across all leagues using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from rosterlake.operators.market import pickups

PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_reach_sketches(results: DataFrame, precision: int = 13) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of managers for each player and season.

    A sketch has `2 ** precision` registers; the default gives a relative error of about 1.2%.
    """
    # Hash the id first, because the sketch ignores empty strings.
    manager_hash = xxhash64("user_id")
    return results.groupBy("player_id", "season").agg(
        count("*").alias("roster_weeks"),
        hll_sketch_agg(manager_hash, precision).alias("sketch"),
    )


def estimate_player_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct managers per player and season, plus an all-time row with a null season."""
    seasons = explode(array("season", lit(None)))
    return (
        sketches.withColumn("season", seasons)
        .groupBy("player_id", "season")
        .agg(
            F.sum("roster_weeks").alias("roster_weeks"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("managers"),
        )
    )


def score_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of weekly team scores. Each is an observed score of approximate rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    # The sketch uses doubles, and casting its result back to a decimal could change the value.
    points = col("points").cast("double")
    return (
        scores.groupBy("season", "week")
        .agg(
            count("*").alias("teams"),
            percentile_approx(points, fractions, math.ceil(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "quantiles")).alias(
                "percentile", "points"
            ),
        )
        .select("season", "week", "percentile", "teams", "points")
    )


def top_pickups(
    moves: DataFrame, min_share: float = 0.0035, counters: int = 10_000
) -> DataFrame:
    """Find the players with roughly `min_share` or more of a season's pickups, in a single pass.

    Counts come from a frequent-items sketch, with an error of at most 3.5 / `counters` of the
    season's pickups.
    """
    k = min(math.ceil(2 / min_share), counters)
    heavy_hitters = call_function(
        "approx_top_k", col("player_id"), lit(k), lit(counters)
    )
    return (
        pickups(moves)
        .groupBy("season")
        .agg(heavy_hitters.alias("heavy"), count("*").alias("season_pickups"))
        .select(
            "season", inline("heavy").alias("player_id", "pickups"), "season_pickups"
        )
        .filter(col("pickups") >= min_share * col("season_pickups"))
    )
