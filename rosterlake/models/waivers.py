"""Predict waiver bid success and recommend player pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count,
    desc,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    size,
    struct,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.models.learning import (
    fit_and_score,
    fit_and_score_logistic,
    split_last_season,
)
from rosterlake.models.player_form import (
    PLAYER_SEASON_WEEK_KEY,
    compute_prior_form,
    get_max_week,
    aggregate_player_weeks,
)
from rosterlake.operators.joins import join_zero_fill
from rosterlake.operators.market import pickups, settled_claims
from rosterlake.operators.ordering import with_positions
from rosterlake.session import materialize


def predict_claim_odds(moves: DataFrame, results: DataFrame) -> DataFrame:
    """Predict each latest-season bid's win probability from its amount and the player's form.

    A player who recently scored well attracts competing bids, so winning takes a larger bid.
    """
    bids = settled_claims(moves).dropna(subset="bid")
    claims = materialize(
        bids.select("transaction_id", *PLAYER_SEASON_WEEK_KEY, "bid", "won")
    )
    prior_form = materialize(
        compute_prior_form(aggregate_player_weeks(results), get_max_week(claims))
    )
    bid = greatest("bid", lit(0))
    features = [
        bid,
        log1p(bid),
        col("last_points"),
        col("baseline"),
        isnull("last_points"),
    ]
    training, scoring = split_last_season(
        claims.join(prior_form, PLAYER_SEASON_WEEK_KEY, "left")
    )
    return fit_and_score_logistic(training, scoring, features, "won").select(
        "transaction_id", "bid", "won", col("prediction").alias("win_probability")
    )


def recommend_pickups(
    moves: DataFrame, results: DataFrame, top_n: int = 10
) -> DataFrame:
    """Recommend each league's `top_n` available players for the latest week with results.

    Players are ranked once, by predicted pickup probability when available. Each league gets the
    top ranks it hadn't rostered the previous week, which avoids a league-by-player cross join.
    """
    player_weeks = materialize(aggregate_player_weeks(results))
    season, week = player_weeks.agg(F.max(struct("season", "week"))).first()[0] or (
        0,
        0,
    )
    ranking = _rank_players(_build_pickup_features(player_weeks, moves), season, week)

    rostered_ranks = (
        results.filter((col("season") == season) & (col("week") == week - 1))
        .join(ranking, "player_id")
        .groupBy("league_id")
        .agg(collect_set("position").alias("held"))
    )
    candidate_ranks = sequence(lit(1), size("held").cast("bigint") + top_n)
    top_available_ranks = F.slice(array_except(candidate_ranks, "held"), 1, top_n)
    return (
        rostered_ranks.select(
            "league_id", posexplode(top_available_ranks).alias("index", "position")
        )
        .join(ranking, "position")
        .select("league_id", (col("index") + 1).alias("place"), "player_id")
    )


def _build_pickup_features(player_weeks: DataFrame, moves: DataFrame) -> DataFrame:
    """Build player-week features: prior form, available pool count (`free_in`) and `pickups`.

    A pool is a league or division in which a player can be rostered once. The most-rostered player
    appears in nearly every pool, so their roster count approximates the number of pools.
    """
    prior_form = compute_prior_form(player_weeks, get_max_week(player_weeks))
    pool_counts = player_weeks.groupBy("season", (col("week") + 1).alias("week")).agg(
        (F.max("rosters") + 1).alias("pools")
    )
    pickup_counts = (
        pickups(moves).groupBy(PLAYER_SEASON_WEEK_KEY).agg(count("*").alias("pickups"))
    )
    prior_weeks_window = (
        Window.partitionBy("season", "player_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Smooth towards a 1% prior pickup rate to stabilise estimates for short histories.
    past_rate = (coalesce_zero(F.sum("pickups").over(prior_weeks_window)) + 0.1) / (
        coalesce_zero(F.sum("free_in").over(prior_weeks_window)) + 10
    )
    return materialize(
        join_zero_fill(
            prior_form.join(pool_counts, ["season", "week"]),
            pickup_counts,
            PLAYER_SEASON_WEEK_KEY,
        )
        .withColumn("free_in", col("pools") - coalesce_zero("last_rosters"))
        .withColumn("past_rate", past_rate)
    )


def _rank_players(pickup_features: DataFrame, season: int, week: int) -> DataFrame:
    is_target_season = col("season") == season
    predictions = fit_and_score(
        training=pickup_features.filter(~is_target_season | (col("week") < week)),
        scoring=pickup_features.filter(is_target_season & (col("week") == week)),
        features=[
            col("last_points"),
            col("recent_points"),
            col("baseline"),
            col("last_rosters") / col("pools"),
            log("past_rate"),
        ],
        label=least(col("pickups") / col("free_in"), lit(1.0)),
        family="binomial",
        untrained=coalesce_zero("last_points"),
        weight=col("free_in"),
    ).select("player_id", "prediction")
    ranked = with_positions(predictions, [], [desc("prediction"), "player_id"])
    return materialize(ranked.select("player_id", "position"))
