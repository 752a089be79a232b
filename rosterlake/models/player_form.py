"""Compute point-in-time player form features and forecast weekly points.

The first aggregation reduces all leagues to one row per player and week. Downstream data scales
only with the number of players and weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from rosterlake.functions.amounts import safe_divide
from rosterlake.models.learning import fit_and_score, split_last_season
from rosterlake.session import materialize

PLAYER_SEASON_WEEK_KEY = ["season", "week", "player_id"]


def aggregate_player_weeks(results: DataFrame) -> DataFrame:
    """Compute mean points, roster count and start share for each player and week."""
    return results.groupBy(PLAYER_SEASON_WEEK_KEY).agg(
        safe_divide(F.sum("points"), count("points")).alias("actual"),
        count("*").alias("rosters"),
        (count_if("is_starter") / count("*")).alias("start_share"),
    )


def compute_prior_form(player_weeks: DataFrame, last_week: int) -> DataFrame:
    """For each week up to `last_week`, aggregate each player's earlier weeks in that season."""
    actual = col("actual")
    weeks_ago = col("week") - col("played_in")

    def trailing_mean(value: Column, lookback_weeks: int) -> Column:
        return avg(when(weeks_ago <= lookback_weeks, value))

    return (
        player_weeks.withColumnRenamed("week", "played_in")
        .filter(col("played_in") < last_week)
        .withColumn("week", explode(sequence(col("played_in") + 1, lit(last_week))))
        .groupBy(PLAYER_SEASON_WEEK_KEY)
        .agg(
            count(actual).alias("weeks_scored"),
            avg(actual).alias("baseline"),
            avg(when(actual != 0, actual)).alias("mean_when_playing"),
            bool_or(actual == 0).alias("has_sat_out"),
            trailing_mean(actual, 3).alias("recent_points"),
            trailing_mean(actual, 1).alias("last_points"),
            trailing_mean(col("rosters"), 1).alias("last_rosters"),
            trailing_mean(col("start_share"), 1).alias("last_start_share"),
        )
    )


def get_max_week(df: DataFrame) -> int:
    """Return the maximum week across all seasons, or 0 if there are no rows."""
    return df.agg(F.max("week")).first()[0] or 0


def forecast_points(results: DataFrame, min_prior_weeks: int = 3) -> DataFrame:
    """Forecast the latest season's weekly points, given at least `min_prior_weeks` prior scores.

    A linear model weights the season mean, recent form and the share of rosters starting a player.
    """
    player_weeks = materialize(aggregate_player_weeks(results))
    examples = player_weeks.join(
        compute_prior_form(player_weeks, get_max_week(player_weeks)),
        PLAYER_SEASON_WEEK_KEY,
        "left",
    )
    is_eligible = isnotnull("actual") & (col("weeks_scored") >= min_prior_weeks)
    training, scoring = (
        split.filter(is_eligible) for split in split_last_season(examples)
    )

    baseline = col("baseline")
    mean_when_playing = col("mean_when_playing")
    features = [
        baseline,
        baseline / col("weeks_scored"),
        1 / col("weeks_scored"),
        mean_when_playing,
        # Every player has one bye week per season, so expected points are higher after it.
        when(col("has_sat_out"), mean_when_playing),
        coalesce("recent_points", baseline),
        coalesce("last_points", baseline),
        col("last_start_share"),
    ]
    predictions = fit_and_score(
        training, scoring, features, col("actual"), "gaussian", baseline
    )
    return predictions.select(
        *PLAYER_SEASON_WEEK_KEY,
        "actual",
        "baseline",
        col("prediction").alias("predicted"),
    )
