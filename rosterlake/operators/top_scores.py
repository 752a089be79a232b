"""Weekly top scores and scorers. Only teams with an opponent are eligible; all tied teams win."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, max_by, struct

from rosterlake.functions.amounts import Amount, money_literal
from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.operators.keys import GAME_KEY, LEAGUE_WEEK_KEY

Scope = Literal["league", "season"]

_SCOPE_KEYS = {"league": LEAGUE_WEEK_KEY, "season": ["season", "week"]}
_CONTENDER_COLUMNS = [
    "league_id",
    "season",
    "week",
    "roster_id",
    "user_id",
    "username",
    "points",
]
_GAMES_PER_BUCKET = 2048


def _contested_games(scores: DataFrame) -> DataFrame:
    """Return games with at least two `teams`, along with each game's maximum `points`."""
    games = scores.groupBy(GAME_KEY).agg(
        count("*").alias("teams"), F.max("points").alias("points")
    )
    return games.filter(col("teams") > 1)


def contenders(scores: DataFrame) -> DataFrame:
    """Return the top teams per bucket, as candidates for their league week's top score.

    A bucket is a fixed range of a league week's matchup IDs, which bounds the window partition
    size. Most leagues fit in one bucket; very large leagues span many.
    """
    bucket_window = Window.partitionBy(
        *LEAGUE_WEEK_KEY, floor(col("matchup_id") / _GAMES_PER_BUCKET)
    )
    rank = F.rank().over(bucket_window.orderBy(desc("points")))
    top_games = (
        _contested_games(scores).withColumn("rank", rank).filter(col("rank") == 1)
    )
    return scores.join(top_games, [*GAME_KEY, "points"], "left_semi").select(
        _CONTENDER_COLUMNS
    )


def top_scorers(candidates: DataFrame, scope: Scope = "league") -> DataFrame:
    """Return each week's top-scoring teams, per league or across all leagues in the season."""
    group_keys = _SCOPE_KEYS[scope]
    max_scores = candidates.groupBy(group_keys).agg(F.max("points").alias("points"))
    return candidates.join(max_scores, [*group_keys, "points"]).select(
        _CONTENDER_COLUMNS
    )


def with_leader_counts(leaders: DataFrame) -> DataFrame:
    """Add a `leaders` column counting the teams tied for the top score in each league week."""
    counts = leaders.groupBy(LEAGUE_WEEK_KEY).agg(count("*").alias("leaders"))
    return leaders.join(prepare_for_skew_join(counts), LEAGUE_WEEK_KEY).select(
        *leaders.columns, "leaders"
    )


def high_scores(scores: DataFrame) -> DataFrame:
    """Return each week's top score across leagues, its holder count and the first holder by ID."""
    team_columns = ["league_id", "roster_id", "user_id"]
    score_counts = (
        scores.join(
            prepare_for_skew_join(_contested_games(scores)), GAME_KEY, "left_semi"
        )
        .groupBy("season", "week", "points")
        .agg(count("*").alias("holders"), F.min(struct(*team_columns)).alias("holder"))
    )
    return (
        score_counts.groupBy("season", "week")
        .agg(
            F.sum("holders").alias("teams"),
            F.max("points").alias("highest_score"),
            max_by("holders", "points").alias("holders"),
            max_by("holder", "points").alias("holder"),
        )
        .select("season", "week", "teams", "highest_score", "holders", "holder.*")
    )


def weekly_winners(candidates: DataFrame, scope: Scope = "league") -> DataFrame:
    """Return one row per league week and winning manager, deduplicated across their rosters."""
    leaders = top_scorers(candidates, scope)
    return leaders.select("season", *LEAGUE_WEEK_KEY, "user_id", "points").distinct()


def wins_by_league(winners: DataFrame) -> DataFrame:
    """Count weekly wins per manager and league."""
    return winners.groupBy("user_id", "league_id").agg(count("*").alias("weekly_wins"))


def wins_by_user(winners: DataFrame) -> DataFrame:
    """Count weekly wins per manager. Winning the same week in two leagues counts twice."""
    return winners.groupBy("user_id").agg(count("*").alias("weekly_wins"))


def with_career_wins(league_wins: DataFrame) -> DataFrame:
    """Add each manager's total wins across all leagues to the output of `wins_by_league`."""
    career_totals = league_wins.groupBy("user_id").agg(
        F.sum("weekly_wins").alias("career_wins")
    )
    return league_wins.join(prepare_for_skew_join(career_totals), "user_id")


def season_prizes(winners: DataFrame, weekly_prize: Amount) -> DataFrame:
    """Aggregate weekly wins, prize money and best score per season and manager."""
    return winners.groupBy("season", "user_id").agg(
        count("*").alias("weekly_wins"),
        (count("*") * money_literal(weekly_prize)).alias("prize"),
        F.max("points").alias("best_score"),
    )
