"""Publish a schedule for every league, and list the leagues that need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, isnull, lit

from rosterlake.functions.nested import matching_labels
from rosterlake.operators import drafts
from rosterlake.operators.drafts import SchedulePolicy
from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.operators.schedule_search import (
    DEFAULT_ATTEMPTS,
    check_schedules,
    search_schedules,
)
from rosterlake.operators.wishes import obstacles, explode_by_team
from rosterlake.session import materialize
from rosterlake.sources.warehouse import Warehouse

DRAWN_SCHEDULES_TABLE = "drawn_schedules"
DRAWN_FAILURES_TABLE = "drawn_schedule_failures"
CHOSEN_SCHEDULES_TABLE = "chosen_schedules"
UNSCHEDULED_LEAGUES_TABLE = "leagues_without_schedule"


def publish_drawn_schedules(
    teams: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    seed: int = 0,
    policy: SchedulePolicy = SchedulePolicy(),
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Generate and write the schedules, and return them with a per-league `passed` flag.

    `drawn_schedule_failures` gets one row per league and failed check, with the `reason`. Its
    `impossible` flag marks constraints proven infeasible; otherwise more `attempts` might help.
    """
    warehouse.replace(
        DRAWN_SCHEDULES_TABLE, search_schedules(teams, rules, seed, policy, attempts)
    )
    schedules = warehouse.read(DRAWN_SCHEDULES_TABLE)
    scheduled_teams = (
        explode_by_team(schedules.filter(col("week") == 1))
        .select("league_id", "team")
        .dropna()
    )
    failed_checks = matching_labels(
        {check: ~col(f"{check}_ok") for check in drafts.CHECKS}
    )
    infeasibility_reason = col("obstacles")[col("failed_check")]
    reason = coalesce(infeasibility_reason, lit(f"gave up after {attempts} seatings"))
    warehouse.replace(
        DRAWN_FAILURES_TABLE,
        check_schedules(schedules, rules, policy)
        .select("league_id", explode(failed_checks).alias("failed_check"))
        .join(obstacles(scheduled_teams, rules, policy), "league_id")
        .withColumns({"impossible": infeasibility_reason.isNotNull(), "reason": reason})
        .drop("obstacles"),
    )
    failure_counts = warehouse.read(DRAWN_FAILURES_TABLE).groupBy("league_id").count()
    joined = schedules.join(prepare_for_skew_join(failure_counts), "league_id", "left")
    return joined.select(*schedules.columns, isnull("count").alias("passed"))


def publish_chosen_drafts(
    candidates: DataFrame,
    rules: DataFrame,
    warehouse: Warehouse,
    policy: SchedulePolicy = SchedulePolicy(),
) -> DataFrame:
    """Write each league's first valid draft schedule, and record the leagues that have none.

    Return the stored games, plus a null-padded row for each league without a schedule.
    """
    keys = drafts.draft_keys(candidates)
    games = drafts.explode_draft_games(candidates)
    selected = materialize(
        drafts.choose_drafts(drafts.check_drafts(keys, games, rules, policy))
    )
    warehouse.replace(
        CHOSEN_SCHEDULES_TABLE,
        games.join(selected, selected.columns, "left_semi").drop("mu"),
    )
    warehouse.replace(
        UNSCHEDULED_LEAGUES_TABLE,
        selected.filter(isnull("candidate")).select("league_id"),
    )
    return warehouse.read(CHOSEN_SCHEDULES_TABLE).unionByName(
        warehouse.read(UNSCHEDULED_LEAGUES_TABLE), allowMissingColumns=True
    )
