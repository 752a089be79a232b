"""Queries for forecasts, odds, segments and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.league import LeagueTables
from rosterlake.models import player_form, segments, team_odds, waivers


def player_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's points for the next week using a model trained on past seasons."""
    return player_form.forecast_points(LeagueTables.open(spark, data_dir).results)


def game_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probability for each game in the latest season, using only prior weeks' data."""
    return team_odds.predict_game_odds(LeagueTables.open(spark, data_dir).scores)


def playoff_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each manager's probability of reaching the playoffs after seven weeks of play."""
    tables = LeagueTables.open(spark, data_dir)
    feeds = tables.feeds
    return team_odds.predict_playoff_odds(
        tables.games, feeds["standings"], feeds["playoff_settings"]
    )


def waiver_claim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the success probability of each waiver bid in the latest season."""
    tables = LeagueTables.open(spark, data_dir)
    return waivers.predict_claim_odds(tables.moves, tables.results)


def pickup_recommendations(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Recommend unrostered players to pick up next week in each active league, best first."""
    tables = LeagueTables.open(spark, data_dir)
    return waivers.recommend_pickups(tables.moves, tables.results, places)


def manager_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster managers into four segments by their waiver, free-agent and trade activity rates."""
    tables = LeagueTables.open(spark, data_dir)
    rates = segments.compute_activity_rates(tables.teams, tables.transactions)
    return segments.segment_managers(rates, seed=seed)
