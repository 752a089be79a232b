"""Queries on game, weekly, season and career results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.league import LeagueTables
from rosterlake.operators import elo, power_ratings, records, top_scores
from rosterlake.operators.top_scores import Scope


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each team's result in every game as a win or a loss."""
    return cast_decimals_to_double(
        records.game_outcomes(LeagueTables.open(spark, data_dir).games)
    )


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each league by record and points."""
    return cast_decimals_to_double(
        records.league_standings(LeagueTables.open(spark, data_dir).game_scores)
    )


def playoff_final_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each completed league's final placements and consolation winner from its playoffs."""
    return LeagueTables.open(spark, data_dir).placements


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of managers who have played each other."""
    return cast_decimals_to_double(
        records.head_to_head(LeagueTables.open(spark, data_dir).games)
    )


def all_play_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure schedule luck using each team's record against its whole league every week."""
    return records.all_play_records(LeagueTables.open(spark, data_dir).scores)


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of each team's opponents and whether they overperformed against it."""
    return records.strength_of_schedule(LeagueTables.open(spark, data_dir).games)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's longest and current winning and losing streaks."""
    return records.win_streaks(LeagueTables.open(spark, data_dir).games)


def weekly_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring teams per league week, including ties."""
    leaders = top_scores.top_scorers(LeagueTables.open(spark, data_dir).contenders)
    return cast_decimals_to_double(top_scores.with_leader_counts(leaders))


def weekly_high_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's highest score across all leagues and the team that scored it."""
    return cast_decimals_to_double(
        top_scores.high_scores(LeagueTables.open(spark, data_dir).game_scores)
    )


def weekly_wins(
    spark: SparkSession, data_dir: str, scope: Scope = "league"
) -> DataFrame:
    """Count the weeks in which each manager had the top score."""
    winners = top_scores.weekly_winners(
        LeagueTables.open(spark, data_dir).contenders, scope
    )
    return top_scores.wins_by_user(winners)


def weekly_wins_by_league(
    spark: SparkSession, data_dir: str, scope: Scope = "league"
) -> DataFrame:
    """Count each manager's top-scoring weeks per league, along with their career total."""
    winners = top_scores.weekly_winners(
        LeagueTables.open(spark, data_dir).contenders, scope
    )
    return top_scores.with_career_wins(top_scores.wins_by_league(winners))


def manager_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute global manager Elo ratings by replaying every league's games week by week."""
    return elo.compute_manager_elo(LeagueTables.open(spark, data_dir).games)


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team by scoring margin, adjusted for opponent strength."""
    return cast_decimals_to_double(
        power_ratings.power_ratings(LeagueTables.open(spark, data_dir).games)
    )
