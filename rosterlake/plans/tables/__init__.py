"""Query plans for the flattened league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.league import LeagueTables
from rosterlake.operators import membership, players, transactions

TEAM_ACTIVITY_SQL = """
WITH games_played AS (
    SELECT league_id, roster_id_root AS roster_id, count(*) AS games
    FROM matchup WHERE season >= :first_season GROUP BY ALL
), players_used AS (
    SELECT league_id, roster_id, count(DISTINCT player_id) AS players_started
    FROM results WHERE season >= :first_season AND is_starter GROUP BY ALL
), moves_made AS (
    SELECT league_id, roster_id, count(*) AS moves
    FROM free_agent_transactions WHERE season >= :first_season GROUP BY ALL
), trades_made AS (
    SELECT league_id, roster_id, count(DISTINCT transaction_id) AS trades
    FROM trades_transactions LATERAL VIEW explode(array(roster_id_to, roster_id_from)) AS roster_id
    WHERE season >= :first_season GROUP BY ALL
)
SELECT league_id, roster_id, season, user_id, username,
       coalesce(games, 0) AS games, coalesce(players_started, 0) AS players_started,
       coalesce(moves, 0) AS moves, coalesce(trades, 0) AS trades
FROM users
LEFT JOIN games_played USING (league_id, roster_id)
LEFT JOIN players_used USING (league_id, roster_id)
LEFT JOIN moves_made USING (league_id, roster_id)
LEFT JOIN trades_made USING (league_id, roster_id)
WHERE roster_id IS NOT NULL AND season >= :first_season
"""

SEASON_SCORING_SQL = """
SELECT season, count(*) AS game_rows, max(points_root) AS best_score
FROM matchup WHERE season >= :first_season GROUP BY season
"""


def week_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season weeks of past leagues and the completed weeks of active ones."""
    horizon = LeagueTables.open(spark, data_dir).horizon
    return membership.explode_horizon_weeks(horizon).select(
        "league_id", "season", "week"
    )


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league members with the rosters they own."""
    return LeagueTables.open(spark, data_dir).users


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly points for each rostered player, with the owner and a starter flag."""
    return cast_decimals_to_double(LeagueTables.open(spark, data_dir).results)


def team_week_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total starter points per team and week."""
    return cast_decimals_to_double(LeagueTables.open(spark, data_dir).scores)


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per game, with the team's score and its opponent's."""
    return cast_decimals_to_double(LeagueTables.open(spark, data_dir).games)


def transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transaction, with its league, season and week."""
    return transactions.summarize_transactions(
        LeagueTables.open(spark, data_dir).transactions
    )


def free_agent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waiver claims and free-agent moves, with bid, added and dropped players, and notes."""
    return LeagueTables.open(spark, data_dir).moves


def trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per traded player or waiver budget transfer, with sender and receiver."""
    return LeagueTables.open(spark, data_dir).trades


def players_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players in the latest catalog snapshot, with their common attributes."""
    return LeagueTables.open(spark, data_dir).players.drop("attributes")


def player_attribute_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column type of each catalog attribute in each snapshot."""
    return players.infer_attribute_types(
        LeagueTables.open(spark, data_dir).feeds["player_docs"]
    )
