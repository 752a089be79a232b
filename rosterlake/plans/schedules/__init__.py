"""Queries that generate schedules and validate the draft schedules submitted by leagues."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs import scheduling
from rosterlake.league import LeagueTables
from rosterlake.operators import drafts, fixtures
from rosterlake.operators.drafts import SchedulePolicy
from rosterlake.operators.fixtures import SEASON_WEEKS
from rosterlake.operators.keys import DRAFT_KEY
from rosterlake.operators.schedule_search import DEFAULT_ATTEMPTS
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.warehouse import Warehouse


def _load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixtures.team_names(LeagueTables.open(spark, data_dir).users)


def _get_drafts_and_games(feeds: Feeds) -> tuple[DataFrame, DataFrame]:
    candidates = feeds["schedule_candidates"]
    return drafts.draft_keys(candidates), drafts.explode_draft_games(candidates)


def round_robin(
    spark: SparkSession, data_dir: str, weeks: int = SEASON_WEEKS
) -> DataFrame:
    """Generate one round-robin cycle per league in a deterministic order."""
    return fixtures.build_round_robin(_load_teams(spark, data_dir), weeks)


def season_schedule(
    spark: SparkSession, data_dir: str, weeks: int = SEASON_WEEKS, seed: int = 0
) -> DataFrame:
    """Generate a season schedule per league, randomizing each round-robin cycle."""
    return fixtures.build_season_schedule(_load_teams(spark, data_dir), weeks, seed)


def schedule_search(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    policy: SchedulePolicy = SchedulePolicy(),
    warehouse_dir: str | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Find and store a schedule per league that meets its constraints without quick rematches."""
    rules = Feeds.open(spark, data_dir)["schedule_rules"]
    return scheduling.publish_drawn_schedules(
        _load_teams(spark, data_dir),
        rules,
        Warehouse(spark, warehouse_dir),
        seed,
        policy,
        attempts,
    )


def select_schedule(
    spark: SparkSession,
    data_dir: str,
    policy: SchedulePolicy = SchedulePolicy(),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store each league's first draft that passes all checks; return nulls if it has none."""
    feeds = Feeds.open(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return scheduling.publish_chosen_drafts(
        feeds["schedule_candidates"], feeds["schedule_rules"], warehouse, policy
    )


def schedule_grid(
    spark: SparkSession,
    data_dir: str,
    source: Literal["drafts", "search"] = "drafts",
    seed: int = 0,
    policy: SchedulePolicy = SchedulePolicy(),
) -> DataFrame:
    """Pivot each league's selected draft or generated schedule to one row per week."""
    if source == "search":
        return fixtures.pivot_schedule(schedule_search(spark, data_dir, seed, policy))
    return fixtures.pivot_schedule(
        select_schedule(spark, data_dir, policy).dropna(subset="week")
    )


def schedule_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft schedules in long format, with one labeled row per game."""
    return drafts.explode_draft_games(
        Feeds.open(spark, data_dir)["schedule_candidates"]
    )


def rematch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in weeks for every pair of games between the same teams in each draft."""
    return drafts.compute_rematch_gaps(schedule_long(spark, data_dir))


def marquee_first_weeks(
    spark: SparkSession, data_dir: str, policy: SchedulePolicy = SchedulePolicy()
) -> DataFrame:
    """Find the first week in which each marquee pair plays in each draft."""
    feeds = Feeds.open(spark, data_dir)
    return drafts.find_marquee_first_weeks(
        *_get_drafts_and_games(feeds), feeds["schedule_rules"], policy
    )


def schedule_checks(
    spark: SparkSession, data_dir: str, policy: SchedulePolicy = SchedulePolicy()
) -> DataFrame:
    """Run the marquee, pinned-game and rematch checks on each draft."""
    feeds = Feeds.open(spark, data_dir)
    check_results = drafts.check_drafts(
        *_get_drafts_and_games(feeds), feeds["schedule_rules"], policy
    )
    return check_results.drop("has_games")


def marquee_check(
    spark: SparkSession, data_dir: str, policy: SchedulePolicy = SchedulePolicy()
) -> DataFrame:
    """Check that each draft puts every marquee pair's first game in a distinct, allowed week."""
    return schedule_checks(spark, data_dir, policy).select(*DRAFT_KEY, "marquee_ok")


def pinned_game_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each draft schedules every pinned game in its required week."""
    return schedule_checks(spark, data_dir).select(*DRAFT_KEY, "pinned_ok")


def rematch_check(
    spark: SparkSession, data_dir: str, policy: SchedulePolicy = SchedulePolicy()
) -> DataFrame:
    """Return each draft's minimum rematch gap and whether it satisfies the policy."""
    return schedule_checks(spark, data_dir, policy).select(
        *DRAFT_KEY, "min_gap", "rematch_ok"
    )


def schedule_failure_counts(
    spark: SparkSession, data_dir: str, policy: SchedulePolicy = SchedulePolicy()
) -> DataFrame:
    """Count each league's rejected drafts by the first check they fail."""
    return drafts.count_failures(schedule_checks(spark, data_dir, policy))


def schedule_structure_audit(
    spark: SparkSession, data_dir: str, weeks: int = SEASON_WEEKS
) -> DataFrame:
    """Check that each draft includes every team in its league exactly once per week."""
    keys, games = _get_drafts_and_games(Feeds.open(spark, data_dir))
    return drafts.audit_draft_structure(
        keys, games, _load_teams(spark, data_dir), weeks
    )


def schedule_what_if_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each team's win totals under its league's draft schedules, using actual scores."""
    scores = LeagueTables.open(spark, data_dir).scores
    return drafts.simulate_win_ranges(schedule_long(spark, data_dir), scores)
