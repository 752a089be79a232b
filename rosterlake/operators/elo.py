"""Compute Elo ratings for all managers on a shared scale.

Each week depends on the previous one, so weeks are processed sequentially, each as a distributed
step over all leagues. Every manager's row holds their fixtures for the next few weeks. A step uses
message passing: each row emits its rating to that week's opponents, and the messages are grouped by
recipient. This takes one shuffle and no join.

A skewed account with many opponents is split into several rows (`shards`), each holding a subset of
its fixtures. Only seasons with such an account need a second shuffle to aggregate across shards.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.functions.scoring import root_margin
from rosterlake.operators.joins import union_batches
from rosterlake.session import materialize, make_iteration_materializer

Step = Callable[[DataFrame], DataFrame]

_WEEKS_PER_CHECKPOINT = 8
_SHARD_KEY = ["user_id", "shard"]
_STANDING_COLUMNS = ["games", "seasons", "rating", "peak"]


@dataclass(frozen=True)
class EloScale:
    """Elo parameters: initial rating, maximum weekly change, and the rating gap for 10:1 odds."""

    initial: float = 1500.0
    k_factor: float = 32.0
    spread: float = 400.0


def compute_manager_elo(
    games: DataFrame, scale: EloScale = EloScale(), opponents_per_shard: int = 20_000
) -> DataFrame:
    """Return each manager's game count, final rating and peak rating.

    All games in a week use the ratings from the start of that week, and the update is based on the
    mean of actual minus expected scores. Games between a manager's own rosters are excluded.
    `opponents_per_shard` is an approximate limit on the opponents held in one row for one week.
    """
    pairings = materialize(_aggregate_weekly_pairings(games), partition_by=("season",))
    managers = materialize(_init_ratings(pairings, scale, opponents_per_shard))
    sharded_managers = managers.filter(col("shards") > 1)
    # Safe to collect: the results are bounded by the number of seasons and weeks played.
    sharded_seasons = {
        row[0]
        for row in sharded_managers.select(explode("seasons")).distinct().collect()
    }
    season_weeks = (
        pairings.groupBy("season").agg(sort_array(collect_set("week"))).collect()
    )

    shard = explode(sequence(lit(0), col("shards") - 1))
    ratings = managers.withColumn("shard", shard).select(
        *_SHARD_KEY, *_STANDING_COLUMNS
    )
    for season, weeks in sorted(season_weeks):
        is_sharded = season in sharded_seasons
        is_active = array_contains("seasons", season)
        schedule = pairings.filter(col("season") == season)
        schedule = _with_shards(schedule, sharded_managers if is_sharded else None)
        updated = _update_season_ratings(
            ratings.filter(is_active),
            schedule,
            weeks,
            _build_weekly_step(scale, is_sharded),
        )
        ratings = updated.unionByName(ratings.filter(~is_active))
    return ratings.filter(col("shard") == 0).select(
        "user_id", "games", "rating", "peak"
    )


def _aggregate_weekly_pairings(games: DataFrame) -> DataFrame:
    """Count `meetings` and sum the opponent's `score` per week, manager and opponent."""
    return (
        games.withColumnsRenamed(
            {"user_id_root": "user_id", "user_id_challenger": "opponent"}
        )
        .filter(col("user_id") != col("opponent"))
        .groupBy("season", "week", "user_id", "opponent")
        .agg(
            count("*").alias("meetings"),
            F.sum((1 - signum(root_margin())) / 2).alias("score"),
        )
    )


def _init_ratings(
    pairings: DataFrame, scale: EloScale, opponents_per_shard: int
) -> DataFrame:
    return (
        pairings.groupBy("user_id", "season", "week")
        .agg(count("*").alias("opponents"), F.sum("meetings").alias("games"))
        .groupBy("user_id")
        .agg(
            F.sum("games").alias("games"),
            collect_set("season").alias("seasons"),
            ceil(F.max("opponents") / opponents_per_shard).alias("shards"),
        )
        .withColumns({name: lit(float(scale.initial)) for name in ("rating", "peak")})
    )


def _with_shards(pairings: DataFrame, sharded_managers: DataFrame | None) -> DataFrame:
    """Add the manager's `shard` and the `opponent_shard` to each pairing."""
    if sharded_managers is None:
        return pairings.withColumns({"shard": lit(0), "opponent_shard": lit(0)})
    sides = {
        "shard": ("user_id", "opponent"),
        "opponent_shard": ("opponent", "user_id"),
    }
    for name, (join_key, hash_key) in sides.items():
        shard_counts = sharded_managers.select(col("user_id").alias(join_key), "shards")
        pairings = (
            pairings.join(shard_counts, join_key, "left")
            .withColumn(name, coalesce_zero(pmod(xxhash64(hash_key), "shards")))
            .drop("shards")
        )
    return materialize(pairings)


def _update_season_ratings(
    ratings: DataFrame, schedule: DataFrame, weeks: Sequence[int], weekly_step: Step
) -> DataFrame:
    """Apply weekly updates in batches, materializing the ratings after each batch."""
    checkpoint = make_iteration_materializer(ratings.sparkSession)
    for week_batch in itertools.batched(weeks, _WEEKS_PER_CHECKPOINT):
        state = _with_fixtures(ratings, schedule, list(week_batch))
        for _ in week_batch:
            state = weekly_step(state)
        ratings = checkpoint(
            state.select(*_SHARD_KEY, *[f"own.{name}" for name in _STANDING_COLUMNS])
        )
    return ratings


def _with_fixtures(
    ratings: DataFrame, schedule: DataFrame, weeks: list[int]
) -> DataFrame:
    """Nest each shard's state and fixtures in `own`. `turn` is a 1-based index into `weeks`."""
    week_index = array_position(lit(weeks), col("week")).alias("turn")
    fixture = struct(week_index, "opponent", "opponent_shard", "meetings", "score")
    fixtures = schedule.filter(col("week").isin(weeks)).select(
        *_SHARD_KEY, fixture.alias("fixture")
    )
    state = struct(
        *[first(name, ignorenulls=True).alias(name) for name in _STANDING_COLUMNS],
        collect_list("fixture").alias("fixtures"),
        lit(1).alias("turn"),
    )
    return (
        union_batches([ratings, fixtures]).groupBy(_SHARD_KEY).agg(state.alias("own"))
    )


def _build_weekly_step(scale: EloScale, is_sharded: bool) -> Step:
    """Build a transform that advances the rating state by one week."""

    def sum_over_opponents(value_fn: Callable[[Column], Column]) -> Column:
        shard_total = aggregate(
            "met", lit(0.0), lambda acc, message: acc + value_fn(message)
        )
        return (
            F.sum(shard_total).over(Window.partitionBy("user_id"))
            if is_sharded
            else shard_total
        )

    def score_residual(message: Column) -> Column:
        odds_against = F.pow(
            10.0, (message["rating"] - col("own.rating")) / scale.spread
        )
        return message["score"] - message["meetings"] / (1 + odds_against)

    mean_residual = try_divide(
        sum_over_opponents(score_residual),
        sum_over_opponents(lambda message: message["meetings"]),
    )
    rating = col("own.rating") + scale.k_factor * coalesce_zero(mean_residual)
    next_state = struct(
        "own.games",
        "own.seasons",
        rating.alias("rating"),
        greatest("own.peak", rating).alias("peak"),
        F.filter("own.fixtures", lambda game: game["turn"] > col("own.turn")).alias(
            "fixtures"
        ),
        (col("own.turn") + 1).alias("turn"),
    ).alias("own")
    agg_exprs = first("own", ignorenulls=True).alias("own"), collect_list("met").alias(
        "met"
    )
    shard_key = [col(name) for name in _SHARD_KEY]
    messages = inline(_build_messages())
    return (
        lambda df: df.select(messages)
        .groupBy(shard_key)
        .agg(*agg_exprs)
        .select(*shard_key, next_state)
    )


def _build_messages() -> Column:
    """Build a row's messages: `own` to itself, and its rating and their score to each opponent."""

    def build_opponent_message(game: Column) -> Column:
        return struct(
            game["opponent"].alias("user_id"),
            game["opponent_shard"].alias("shard"),
            lit(None).alias("own"),
            struct("own.rating", game["meetings"], game["score"]).alias("met"),
        )

    current_fixtures = F.filter(
        "own.fixtures", lambda game: game["turn"] == col("own.turn")
    )
    self_message = struct(*_SHARD_KEY, "own", lit(None).alias("met"))
    return concat(
        array(self_message), transform(current_fixtures, build_opponent_message)
    )
