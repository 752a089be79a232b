"""Predict win and playoff probabilities.

Scoring rules vary by league, so points are normalised against the opponent or the league average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    least,
    lit,
    nullifzero,
    when,
)

from rosterlake.functions.amounts import safe_divide
from rosterlake.functions.scoring import root_wins
from rosterlake.models.learning import fit_and_score_logistic, split_last_season
from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.operators.keys import GAME_SIDE_KEY, TEAM_KEY
from rosterlake.operators.lineups import (
    deduplicate_games,
    pair_opponents,
    select_root_side,
)


def predict_game_odds(scores: DataFrame, first_week: int = 4) -> DataFrame:
    """Predict the root side's win probability in each latest-season game from prior weeks."""
    team_window = Window.partitionBy(TEAM_KEY).orderBy("week")
    # A score of 0 means the lineup wasn't set, so it says little about team strength.
    points = nullifzero("points").cast("double")
    form_features = {
        "season_mean": avg(points).over(
            team_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "recent_mean": avg(points).over(team_window.rowsBetween(-3, -1)),
        "last_score": lag("points").over(team_window).cast("double"),
    }
    games = deduplicate_games(
        pair_opponents(scores.withColumns(form_features), list(form_features))
    )
    training, scoring = (
        split.filter(col("week") >= first_week)
        for split in split_last_season(games.withColumn("won", root_wins()))
    )
    scale = F.abs("season_mean_root") + F.abs("season_mean_challenger")
    relative_margins = [
        safe_divide(col(f"{name}_root") - col(f"{name}_challenger"), scale)
        for name in form_features
    ]
    return fit_and_score_logistic(training, scoring, relative_margins, "won").select(
        *GAME_SIDE_KEY, "won", col("prediction").alias("win_probability")
    )


def predict_playoff_odds(
    games: DataFrame,
    standings: DataFrame,
    playoff_settings: DataFrame,
    through_week: int = 7,
) -> DataFrame:
    """Predict each manager's playoff odds as of `through_week` in the latest recorded season."""
    manager_key = ["league_id", "user_id"]
    manager_stats = (
        select_root_side(games.filter(col("week") <= through_week))
        .groupBy("season", *manager_key)
        .agg(
            (count_if(root_wins()) / count("*")).alias("win_rate"),
            safe_divide(F.sum("points"), count("*")).alias("mean_points"),
        )
    )
    league_stats = manager_stats.groupBy("league_id").agg(
        count("*").alias("managers"), avg(F.abs("mean_points")).alias("league_points")
    )
    labels = (
        standings.filter(col("playoff").isin(0, 1))
        .groupBy(manager_key)
        .agg((F.max("playoff") == 1).alias("made_playoff"))
    )
    league_stats = league_stats.join(playoff_settings, "league_id", "left")
    examples = manager_stats.join(
        prepare_for_skew_join(league_stats), "league_id"
    ).join(labels, manager_key)
    manager_count = col("managers")
    has_playoff_size = isnotnull("playoff_teams")
    features = [
        col("win_rate"),
        safe_divide(col("mean_points"), col("league_points")),
        when(has_playoff_size, least(col("playoff_teams") / manager_count, lit(1.0))),
        # Fit a separate coefficient for leagues where the number of playoff teams is missing.
        when(~has_playoff_size, 1 / manager_count),
    ]
    return fit_and_score_logistic(
        *split_last_season(examples), features, "made_playoff"
    ).select(
        *manager_key, "made_playoff", col("prediction").alias("playoff_probability")
    )
