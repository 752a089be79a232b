"""Normalize league schedule constraints and detect those that are infeasible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    map_from_arrays,
    replace,
    when,
)

from rosterlake.operators.drafts import SchedulePolicy, filter_valid_rules
from rosterlake.operators.joins import union_batches

CONSTRAINT_KEY = ["league_id", "team_a", "team_b", "week"]


def deduplicate_constraints(rules: DataFrame) -> DataFrame:
    """Deduplicate valid constraints, ignoring team order. `week` is null for a marquee pair."""
    sorted_teams = {
        "team_a": least("team_a", "team_b"),
        "team_b": greatest("team_a", "team_b"),
    }
    return filter_valid_rules(rules).withColumns(sorted_teams).distinct()


def explode_by_team(constraints: DataFrame) -> DataFrame:
    """Explode each constraint into two rows, one per `team`."""
    return constraints.withColumn("team", explode(array("team_a", "team_b")))


def obstacles(teams: DataFrame, rules: DataFrame, policy: SchedulePolicy) -> DataFrame:
    """Return each league's `obstacles`: a map from check name to infeasibility reason, if any.

    Only direct conflicts are detected. Constraints without any may still be jointly infeasible.
    """
    week = col("week")
    # Strip apostrophes to match how the schedule checks compare team names.
    normalized_names = {name: replace(name, lit("'")) for name in ("team_a", "team_b")}
    known_teams = teams.withColumns(
        {"team": replace("team", lit("'")), "known": lit(True)}
    )
    pair_window = Window.partitionBy("league_id", "team_a", "team_b").orderBy("week")
    rematch_gap = week.cast("long") - lag("week").over(pair_window)
    is_forbidden_opener = (
        isnull(first("week").over(pair_window)) & (week == 1) & policy.forbids(week)
    )
    constraints = deduplicate_constraints(rules.withColumns(normalized_names))
    team_week_stats = (
        explode_by_team(
            constraints.withColumns({"gap": rematch_gap, "opens": is_forbidden_opener})
        )
        .groupBy("league_id", "team", "week")
        .agg(
            count("*").alias("games"),
            bool_or(col("team_a") == col("team_b")).alias("meets_itself"),
            F.min("gap").alias("gap"),
            bool_or("opens").alias("opens"),
        )
        .join(known_teams.distinct(), ["league_id", "team"], "left")
    )
    league_sizes = teams.groupBy("league_id").agg(count("*").alias("teams"))

    def has_invalid_pair(condition: Column) -> Column:
        return bool_or(condition & (isnull("known") | col("meets_itself")))

    is_marquee = week.isNull() & isnotnull("team")
    is_pinned = week.isNotNull()
    marquee_pair_count = F.sum(when(is_marquee, col("games"))) / 2
    cycle_weeks = F.max("teams") + F.max("teams") % 2 - 1
    max_infeasible_cycle = min(policy.quick_rematch_gap, policy.weeks - 1)
    conflicts_by_check = {
        "marquee": {
            "a pair isn't two teams of the league": has_invalid_pair(is_marquee),
            "there are more pairs than open weeks": marquee_pair_count
            > policy.open_weeks,
            "a pair is also pinned to a forbidden first week": bool_or("opens"),
        },
        "pinned": {
            "a pair isn't two teams of the league": has_invalid_pair(is_pinned),
            "a week is outside the season": bool_or(~week.between(1, policy.weeks)),
            "a team has two games in one week": bool_or(is_pinned & (col("games") > 1)),
            "a rematch comes too soon": F.min("gap") <= policy.quick_rematch_gap,
        },
        "rematch": {"there are too few teams": cycle_weeks <= max_infeasible_cycle},
    }
    reasons = [
        coalesce(*[when(condition, reason) for reason, condition in conflicts.items()])
        for conflicts in conflicts_by_check.values()
    ]
    reason_by_check = map_from_arrays(lit([*conflicts_by_check]), array(*reasons))
    return (
        union_batches([team_week_stats, league_sizes])
        .groupBy("league_id")
        .agg(reason_by_check.alias("obstacles"))
    )
