"""Data quality checks on the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.jobs import quarantine
from rosterlake.league import LeagueTables
from rosterlake.operators import lineups, playoffs, quality
from rosterlake.operators.payouts import PrizeRules
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.warehouse import Warehouse


def matchup_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine lineups that a load would drop or miscount, and report the reasons."""
    feeds = Feeds.open(spark, data_dir)
    return quarantine.quarantine_matchups(feeds, Warehouse(spark, warehouse_dir))


def transaction_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine transactions that would lose data when flattened, and report the reasons."""
    feeds = Feeds.open(spark, data_dir)
    return quarantine.quarantine_transactions(feeds, Warehouse(spark, warehouse_dir))


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or incomplete league weeks that need to be refetched."""
    tables = LeagueTables.open(spark, data_dir)
    return quality.find_incomplete_weeks(
        tables.horizon, tables.feeds["rosters"], tables.feeds["matchups"]
    )


def stat_correction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose outcome changed between the first and the latest fetch."""
    tables = LeagueTables.open(spark, data_dir)
    score_versions = lineups.compare_first_and_latest_scores(tables.scored_fetches)
    return cast_decimals_to_double(
        quality.find_outcome_flips(score_versions, tables.teams)
    )


def starter_rule_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose outcome is wrong if starter IDs are matched by substring (`10` in `101`)."""
    tables = LeagueTables.open(spark, data_dir)
    score_versions = lineups.compare_substring_and_exact_scores(
        tables.feeds["matchups"]
    )
    return cast_decimals_to_double(
        quality.find_outcome_flips(score_versions, tables.teams)
    )


def podium_standings_reconcile(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Find top-three finish or prize mismatches between the manual podium and standings sheets."""
    feeds = LeagueTables.open(spark, data_dir).feeds
    mismatches = quality.find_sheet_mismatches(
        feeds["podium"], feeds["standings"], rules.first_year
    )
    return cast_decimals_to_double(mismatches)


def standings_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placements in the manually maintained standings that disagree with playoff results."""
    tables = LeagueTables.open(spark, data_dir)
    return playoffs.find_sheet_issues(tables.placements, tables.feeds["standings"])


def podium_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find podium IDs that match no member, with the affected prize money and likely match."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        quality.find_unmatched_sheet_ids(tables.feeds["podium"], tables.members)
    )


def roster_move_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find week-to-week lineup changes with no matching transaction, and vice versa."""
    tables = LeagueTables.open(spark, data_dir)
    return quality.find_unexplained_roster_changes(tables.lineups, tables.transactions)
