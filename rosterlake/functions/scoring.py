"""Row-level scoring expressions for line-ups and games."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    exists,
    expr,
    lit,
    map_filter,
    map_keys,
    map_values,
    size,
    when,
)

TEAM_POINTS_TYPE = "decimal(16,2)"
_TYPICAL_STARTER_SLOTS = 10


def starter_flag(player_id: Column) -> Column:
    """Return whether a player is in the row's `starters`; never null."""
    return coalesce(array_contains("starters", player_id), lit(False))


def substring_starters() -> Column:
    """Return rostered player ids that equal or occur within a starter's id, like `10` in `101`."""

    def is_starter_substring(player_id: Column) -> Column:
        return exists("starters", lambda starter: starter.contains(player_id))

    return F.filter(map_keys("players_points"), is_starter_substring)


def started_players() -> Column:
    """Filter a line-up's `players_points` map to its `starters`."""
    return map_filter("players_points", lambda player_id, _: starter_flag(player_id))


def sum_points(points: Column) -> Column:
    """Sum an array of points as exact decimals, treating null elements as 0."""
    zero = lit(0).cast(TEAM_POINTS_TYPE)
    return aggregate(
        points,
        zero,
        lambda acc, value: coalesce((acc + value).cast(TEAM_POINTS_TYPE), acc),
    )


def starter_total() -> Column:
    """Sum the exact points of `starters`, which must be distinct; null if none is rostered.

    This runs on every row of the largest table. Spark interprets lambdas but generates code for
    plain expressions, so the sum is unrolled for typical line-ups. Only atypical ones fall back to
    higher-order functions.
    """
    starter_points = map_values(started_players())
    fallback_sum = when(size(starter_points) > 0, sum_points(starter_points))
    slot_exprs = [
        f"players_points[get(starters, {slot})]"
        for slot in range(_TYPICAL_STARTER_SLOTS)
    ]
    use_fast_path = expr(
        f"size(starters) <= {_TYPICAL_STARTER_SLOTS} AND {slot_exprs[0]} IS NOT NULL"
    )
    unrolled_sum = expr(
        " + ".join(f"coalesce({points}, 0.00)" for points in slot_exprs)
    )
    return when(use_fast_path, unrolled_sum.cast(TEAM_POINTS_TYPE)).otherwise(
        fallback_sum
    )


def root_margin() -> Column:
    """Return the root team's points minus the challenger's points."""
    return col("points_root") - col("points_challenger")


def root_wins() -> Column:
    """Return whether the root team wins the game. A tie is not a win for either team."""
    return col("points_root") > col("points_challenger")
