"""Transforms for league settings, load horizons and membership."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from rosterlake.functions.amounts import safe_divide
from rosterlake.functions.text import season_year
from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.session import materialize

USER_COLUMNS = ["league_id", "season", "user_id", "username", "roster_id"]


def parse_league_settings(leagues: DataFrame) -> DataFrame:
    """Return one typed settings row per league. `bids_count` is true if waivers use bidding."""
    return leagues.select(
        "league_id",
        season_year(col("season")).alias("season"),
        col("status").alias("league_status"),
        "settings.playoff_week_start",
        coalesce(col("settings.waiver_type") > 0, lit(False)).alias("bids_count"),
    )


def get_current_season_and_week(
    season_state: DataFrame,
) -> tuple[int | None, int | None]:
    """Return the latest season and its current week, or `(None, None)` if the state is empty."""
    parsed_state = season_state.select(
        season_year(col("season")).alias("season"), "week"
    )
    return tuple(parsed_state.orderBy(desc("season")).first() or (None, None))


def with_end_week(settings: DataFrame, season_state: DataFrame) -> DataFrame:
    """Add the exclusive upper bound `end_week` and drop leagues with no weeks to load.

    Past seasons are loaded up to the start of the playoffs, and others up to the current week.
    """
    current_season, current_week = (
        lit(value).cast("int") for value in get_current_season_and_week(season_state)
    )
    is_past = col("season") < current_season
    end_week = when(is_past, col("playoff_week_start")).when(~is_past, current_week)
    return settings.withColumn("end_week", end_week).filter(col("end_week") > 1)


def in_horizon() -> Column:
    """Return a predicate that checks whether `week` is in the load horizon `[1, end_week)`."""
    return (col("week") >= 1) & (col("week") < col("end_week"))


def explode_horizon_weeks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `week` in `[1, end_week)`."""
    return df.withColumn("week", explode(sequence(lit(1), col("end_week") - 1)))


def members(league_users: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the distinct members of the given leagues, joined to their league's settings."""
    users = league_users.select(
        "league_id", "user_id", col("display_name").alias("username")
    )
    return users.distinct().join(settings, "league_id")


def with_rosters(members: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return one row per member and owned roster. Members without one get a null `roster_id`."""
    roster_owners = rosters.select(
        "league_id", col("owner_id").alias("user_id"), "roster_id"
    ).distinct()
    return members.join(roster_owners, ["league_id", "user_id"], "left")


def teams_from_users(users: DataFrame, horizon: DataFrame) -> DataFrame:
    """Return the owned rosters from stored users, joined to their league's `horizon` columns."""
    return (
        users.dropna(subset="roster_id")
        .distinct()
        .join(horizon, ["league_id", "season"])
    )


def manager_retention(members: DataFrame) -> DataFrame:
    """Compute manager retention per season, with cohorts defined by first season.

    `returned` counts managers who came back after missing the previous season. Each manager's
    season array stays small regardless of league count, and the final window processes only one row
    per cohort and season.
    """
    manager_seasons = members.groupBy("user_id").agg(
        collect_set("season").alias("seasons")
    )
    season, cohort = col("season"), col("cohort")
    is_reactivated = (season > cohort) & ~array_contains("seasons", season - 1)
    counts = (
        manager_seasons.select(
            "seasons",
            array_min("seasons").alias("cohort"),
            explode("seasons").alias("season"),
        )
        .groupBy("cohort", "season")
        .agg(count("*").alias("active"), count_if(is_reactivated).alias("returned"))
    )
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort",
        "season",
        cohort_size.alias("cohort_size"),
        "active",
        "returned",
        safe_divide(col("active"), cohort_size).alias("retention"),
    )


def name_history(members: DataFrame) -> DataFrame:
    """Return each manager's usernames, with the first and last season each was used.

    Career stats are keyed by username, so they are split for a manager with several usernames
    (`names`) and merged for a username shared by several managers (`bearers`).
    """
    history = materialize(
        members.dropna(subset="username")
        .groupBy("user_id", "username")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            count("*").alias("leagues"),
        )
    )
    with_counts = history
    for key, count_col in (("user_id", "names"), ("username", "bearers")):
        with_counts = with_counts.join(
            prepare_for_skew_join(
                history.groupBy(key).agg(count("*").alias(count_col))
            ),
            key,
        )
    return with_counts.select(*history.columns, "names", "bearers")
