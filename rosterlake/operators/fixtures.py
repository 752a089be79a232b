"""Generate round-robin schedules for all leagues in parallel.

A schedule has the columns `league_id, week, slot, team_a, team_b`. `team_a` is the name that sorts
first, and `team_b` is null for a bye. Slots are computed independently for each team and week, and
teams are paired by grouping on the slot, so no task has to hold an entire league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from rosterlake.functions.circle import shuffled_seat, slot_in_round
from rosterlake.operators.ordering import Order, with_positions

SEASON_WEEKS = 14


def team_names(users: DataFrame) -> DataFrame:
    """Return the teams to schedule: the distinct usernames of each league's roster owners."""
    owners = users.dropna(subset=["roster_id", "username"])
    return owners.select("league_id", col("username").alias("team")).distinct()


def seat_teams(teams: DataFrame, order: Order = ("team",)) -> DataFrame:
    """Assign each league's teams a 0-based `seat` by `order`, padding `seats` to an even number.

    Leagues with fewer than two teams are excluded.
    """
    team_count = col("group_size")
    return (
        with_positions(teams, ["league_id"], order)
        .filter(team_count >= 2)
        .select(
            "league_id",
            "team",
            (col("position") - 1).alias("seat"),
            (team_count + team_count % 2).alias("seats"),
        )
    )


def games_from_rounds(team_weeks: DataFrame, round_number: Column) -> DataFrame:
    """Pair team-week rows into games, based on each team's seat and the week's round number."""
    slot = slot_in_round(col("seat"), col("seats"), round_number)
    return team_weeks.groupBy(
        "league_id",
        col("week").cast("int").alias("week"),
        slot.cast("int").alias("slot"),
    ).agg(
        F.min("team").alias("team_a"),
        when(count("*") == 2, F.max("team")).alias("team_b"),
    )


def build_round_robin(teams: DataFrame, weeks: int = SEASON_WEEKS) -> DataFrame:
    """Build a single round robin (no rematches) in team name order, truncated to `weeks` weeks."""
    _check_weeks(weeks)
    last_week = least(col("seats") - 1, lit(weeks))
    team_weeks = seat_teams(teams).withColumn(
        "week", explode(sequence(lit(1), last_week))
    )
    return games_from_rounds(team_weeks, col("week") - 1)


def build_season_schedule(
    teams: DataFrame, weeks: int = SEASON_WEEKS, seed: int = 0
) -> DataFrame:
    """Build exactly `weeks` weeks of round robins, randomizing seats for each league and cycle."""
    _check_weeks(weeks)
    cycle_length = col("seats") - 1
    cycle_start = col("cycle_start")
    cycle_seed = xxhash64(lit(seed), "league_id", cycle_start)
    cycle_weeks = sequence(
        cycle_start, least(cycle_start + cycle_length - 1, lit(weeks))
    )
    team_weeks = (
        seat_teams(teams)
        .withColumn("cycle_start", explode(sequence(lit(1), lit(weeks), cycle_length)))
        .withColumn("seat", shuffled_seat(col("seat"), col("seats"), cycle_seed))
        .withColumn("week", explode(cycle_weeks))
    )
    return games_from_rounds(team_weeks, col("week") - cycle_start)


def pivot_schedule(schedule: DataFrame, games_per_line: int = 8) -> DataFrame:
    """Pivot a schedule for spreadsheets: one row per week, with columns `game_1`, `game_2`, etc.

    A week with more than `games_per_line` games wraps onto additional rows, numbered by `line`.
    """
    if games_per_line < 1:
        raise ValueError("a line needs at least one game")
    slot = col("slot")
    columns = [f"game_{n + 1}" for n in range(games_per_line)]
    opponent = coalesce(concat(lit(" vs "), "team_b"), lit(" (bye)"))
    return (
        schedule.withColumn("column", lit(columns)[slot % games_per_line])
        .groupBy("league_id", "week", (floor(slot / games_per_line) + 1).alias("line"))
        .pivot("column", columns)
        .agg(F.max(concat("team_a", opponent)))
    )


def _check_weeks(weeks: int) -> None:
    if weeks < 1:
        raise ValueError("a schedule needs at least one week")
