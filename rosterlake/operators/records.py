"""Game, season, head-to-head and career win-loss records. A tie counts as a loss for both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, max_by, when

from rosterlake.functions.amounts import coalesce_zero, safe_divide, total
from rosterlake.functions.scoring import root_margin, root_wins
from rosterlake.operators.joins import join_zero_fill
from rosterlake.operators.keys import GAME_KEY, LEAGUE_WEEK_KEY, TEAM_KEY
from rosterlake.operators.lineups import select_root_side
from rosterlake.operators.ordering import (
    with_comparison_counts,
    with_positions,
    with_running_totals,
)
from rosterlake.session import materialize


def game_outcomes(games: DataFrame) -> DataFrame:
    """Return each side of every game with its `result`."""
    return games.select(
        "league_id",
        "season",
        "week",
        "matchup_id",
        "roster_id_root",
        "roster_id_challenger",
        "username_root",
        "username_challenger",
        "points_root",
        "points_challenger",
        when(root_wins(), "win").otherwise("loss").alias("result"),
    )


def career_records(games: DataFrame) -> DataFrame:
    """Return the all-time record and points per username, ordered by wins descending.

    Rows are keyed by username: a renamed manager gets two, and managers sharing a name are merged.
    """
    careers = (
        select_root_side(games)
        .groupBy("username")
        .agg(
            count_if(root_wins()).alias("wins"),
            count_if(~root_wins()).alias("losses"),
            F.sum("points").alias("points_sum"),
            safe_divide(F.sum("points"), count("*")).alias("points_mean"),
        )
    )
    return (
        with_comparison_counts(careers, [], "wins")
        .select(*careers.columns, (col("higher") + 1).alias("wins_rank"))
        .orderBy(desc("wins"), "username")
    )


def season_records(scores: DataFrame) -> DataFrame:
    """Return the season record and points of every team that has played.

    A team gets one win per lower-scoring team in its game. Counting these avoids pairing or
    collecting the teams, however many share a game.
    """
    losses = col("equal") + col("higher")
    opponent_count = col("lower") + losses
    return (
        with_comparison_counts(scores, GAME_KEY, "points")
        .filter(opponent_count > 0)
        .groupBy("league_id", "season", "roster_id", "user_id")
        .agg(
            F.sum("lower").alias("wins"),
            F.sum(losses).alias("losses"),
            F.sum(col("points") * opponent_count).alias("points_for"),
            F.sum("others_total").alias("points_against"),
        )
    )


def with_standings_positions(records: DataFrame) -> DataFrame:
    """Add `position` and `group_size` per league, ranking by wins, points scored, then roster id."""
    sort_order = [desc("wins"), desc("points_for"), "roster_id"]
    return with_positions(records, ["league_id"], sort_order)


def league_standings(scores: DataFrame) -> DataFrame:
    """Return each league's standings for the teams that have played."""
    return with_standings_positions(season_records(scores)).drop("group_size")


def head_to_head(games: DataFrame) -> DataFrame:
    """Return the all-time record of each pair of managers who have met, across all leagues."""
    return (
        games.filter(col("user_id_root") < col("user_id_challenger"))
        .groupBy(
            col("user_id_root").alias("user_a"),
            col("user_id_challenger").alias("user_b"),
        )
        .agg(
            count("*").alias("games"),
            count_if(root_margin() > 0).alias("wins_a"),
            count_if(root_margin() < 0).alias("wins_b"),
            count_if(root_margin() == 0).alias("ties"),
            F.sum("points_root").alias("points_a"),
            F.sum("points_challenger").alias("points_b"),
            F.max("season").alias("last_season"),
        )
    )


def all_play_records(scores: DataFrame) -> DataFrame:
    """Return each team's record had it played every other team every week, and its actual `wins`.

    A team's weekly all-play wins equal the number of teams ranked below it, avoiding a self-join.
    """
    ranked_scores = with_comparison_counts(scores, LEAGUE_WEEK_KEY, "points")
    opponent_count = col("lower") + col("equal") + col("higher")
    all_play = ranked_scores.groupBy(TEAM_KEY).agg(
        F.sum("lower").alias("all_play_wins"),
        F.sum("equal").alias("all_play_ties"),
        F.sum("higher").alias("all_play_losses"),
        total(safe_divide(col("lower"), opponent_count)).alias("expected_wins"),
    )
    return join_zero_fill(
        all_play, season_records(scores).select(*TEAM_KEY, "wins"), TEAM_KEY
    )


def strength_of_schedule(games: DataFrame) -> DataFrame:
    """Compare what each team's opponents scored against it with what they scored against others.

    Opponents are weighted by games played against the team. `bad_luck` is the points per game by
    which they exceeded their average elsewhere; it excludes opponents that played no other team.
    """
    pairings = materialize(
        select_root_side(games)
        .groupBy(*TEAM_KEY, "roster_id_challenger")
        .agg(count("*").alias("met"), F.sum("points").alias("scored"))
    )
    season_totals = pairings.groupBy(TEAM_KEY).agg(
        F.sum("met").alias("all_games"), F.sum("scored").alias("all_points")
    )
    num_games, points = col("met"), col("scored")
    expected = num_games * safe_divide(
        col("all_points") - points, col("all_games") - num_games
    )
    comparable_games = F.sum(when(expected.isNotNull(), num_games))
    return (
        pairings.join(season_totals, TEAM_KEY)
        .groupBy("league_id", col("roster_id_challenger").alias("roster_id"))
        .agg(
            F.sum(num_games).alias("games"),
            safe_divide(F.sum(points), F.sum(num_games)).alias("mean_against"),
            safe_divide(F.sum(expected), comparable_games).alias(
                "opponents_mean_elsewhere"
            ),
            safe_divide(F.sum(points - expected), comparable_games).alias("bad_luck"),
        )
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Return each manager's longest win and loss streaks and current streak (negative for losses).

    Uses gaps and islands: the running count of the opposite outcome is constant within a streak.
    """
    sort_order = [
        "season",
        "week",
        "league_id",
        "roster_id_root",
        "roster_id_challenger",
    ]
    won = col("won")
    outcomes = select_root_side(games).select(
        "user_id", *sort_order, root_wins().alias("won")
    )
    indicators = {"wins": won.cast("int"), "losses": (~won).cast("int")}
    running_wins = col("wins_so_far")
    running_losses = col("losses_so_far")
    streaks = (
        with_running_totals(outcomes, ["user_id"], sort_order, indicators)
        .groupBy("user_id", "won", when(won, running_losses).otherwise(running_wins))
        .agg(
            count("*").alias("length"),
            F.max(running_wins + running_losses).alias("last_game"),
        )
    )
    length = col("length")
    return streaks.groupBy("user_id").agg(
        F.sum(length).alias("games"),
        coalesce_zero(F.max(when(won, length))).alias("longest_wins"),
        coalesce_zero(F.max(when(~won, length))).alias("longest_losses"),
        max_by(when(won, length).otherwise(-length), "last_game").alias(
            "current_streak"
        ),
    )
