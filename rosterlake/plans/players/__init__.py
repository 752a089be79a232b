"""Queries on player ownership, usage and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.league import LeagueTables
from rosterlake.operators import player_usage, similarity, sketches
from rosterlake.sources.warehouse import Warehouse

REACH_SUMMARIES_TABLE = "player_reach_summaries"


def lineup_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's starter points with those of its optimal lineups."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        player_usage.lineup_efficiency(tables.results, tables.players)
    )


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up starter scoring by season, position and week, with subtotals and a grand total."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        player_usage.scoring_rollup(tables.results, tables.players)
    )


def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of leagues that roster and start each player."""
    return player_usage.player_ownership(LeagueTables.open(spark, data_dir).lineups)


def position_leaders(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the highest-scoring players per league and position."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        player_usage.position_leaders(tables.results, tables.players, places)
    )


def starter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs that are frequently started together, with their lift over chance."""
    return player_usage.starter_pairs(LeagueTables.open(spark, data_dir).lineups)


def roster_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's continuous stints on each roster, with the acquisition type."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        player_usage.roster_stints(tables.lineups, tables.transactions)
    )


def similar_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each opening roster's approximate nearest neighbor in another league that season."""
    return similarity.similar_rosters(LeagueTables.open(spark, data_dir).lineups)


def approx_player_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store sketches and use them to estimate how many distinct managers rostered each player."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = LeagueTables.open(spark, data_dir).results
    warehouse.replace(REACH_SUMMARIES_TABLE, sketches.build_reach_sketches(results))
    return sketches.estimate_player_reach(warehouse.read(REACH_SUMMARIES_TABLE))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly team score percentiles across all leagues, for benchmarking scores."""
    return sketches.score_quantiles(LeagueTables.open(spark, data_dir).scores)
