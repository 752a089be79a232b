"""Test accuracy on held-out seasons, absence of data leakage, and behaviour without training data."""

from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from rosterlake import LeagueTables
from rosterlake.models import player_form, segments, team_odds, waivers
from rosterlake.models.learning import fit_and_score_logistic
from rosterlake.plans import predictions
from rosterlake.session import materialize
from tests.duck import run_sql
from tests.helpers import SQL, bag, make_df, query_relation

LAST_SEASON = 2025


@pytest.fixture
def large(sample_data) -> str:
    return str(sample_data / "sf0.1")


def compute_prediction_metrics(predictions_df, label_col, probability_col):
    """Return the ROC AUC, Brier score (mean squared error) and bias (mean error)."""
    pdf = predictions_df.toPandas()
    labels = pdf[label_col]
    probabilities = pdf[probability_col]
    assert probabilities.between(0, 1).all()
    n_pos, n_neg = labels.sum(), (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    return auc, ((probabilities - labels) ** 2).mean(), (probabilities - labels).mean()


def test_forecast_outperforms_season_mean_baseline(spark, large):
    pdf = predictions.player_points_forecast(spark, large).toPandas()
    model_error, baseline_error = (
        np.linalg.norm(pdf[c] - pdf.actual) for c in ("predicted", "baseline")
    )
    assert model_error < 0.98 * baseline_error


def test_game_odds_outperform_random_baseline(spark, large):
    auc, brier_score, _ = compute_prediction_metrics(
        predictions.game_win_model(spark, large), "won", "win_probability"
    )
    assert auc > 0.6 and brier_score < 0.245


def test_claim_odds_meet_auc_and_calibration_thresholds(spark, large):
    auc, _, bias = compute_prediction_metrics(
        predictions.waiver_claim_model(spark, large), "won", "win_probability"
    )
    assert auc > 0.7 and abs(bias) < 0.03


def test_playoff_odds_are_accurate_after_seven_weeks(spark, large):
    odds = predictions.playoff_odds_model(spark, large)
    auc, brier_score, _ = compute_prediction_metrics(
        odds, "made_playoff", "playoff_probability"
    )
    assert auc > 0.85 and brier_score < 0.16


def recommendation_recall(spark, data_dir):
    results = (
        run_sql(SQL["player_results"], data_dir).drop_columns("points").to_pandas()
    )
    season = results.season.max()
    results = results[results.season == season]
    week = results.week.max()
    known_players = set(results[results.week < week].player_id)
    rostered_players = (
        results[results.week == week - 1].groupby("league_id").player_id.agg(set)
    )
    free_agents = {
        league: known_players - players for league, players in rostered_players.items()
    }

    recommendations = predictions.pickup_recommendations(spark, data_dir).collect()
    recommended_pickups = {(row.league_id, row.player_id) for row in recommendations}
    expected_ranks = [
        (league, n + 1)
        for league in free_agents
        for n in range(min(10, len(free_agents[league])))
    ]
    assert sorted(row[:2] for row in recommendations) == sorted(expected_ranks) and len(
        recommended_pickups
    ) == len(expected_ranks)
    assert all(player in free_agents[league] for league, player in recommended_pickups)
    actual_pickups = {
        (move["league_id"], move["player_add"])
        for move in query_relation("free_agent_table", data_dir)
        if (move["season"], move["week"], move["status"]) == (season, week, "complete")
        and move["player_add"] in free_agents.get(move["league_id"], ())
    }
    return len(actual_pickups & recommended_pickups) / max(len(actual_pickups), 1)


def test_recommendations_are_free_agents_and_meet_recall_threshold(
    spark, large, awkward_dir
):
    assert recommendation_recall(spark, large) > 0.18
    recommendation_recall(spark, awkward_dir)


def test_segments_explain_most_of_the_variance(spark, large):
    managers = predictions.manager_segments(spark, large).toPandas()
    rates = managers[["waiver_rate", "free_agent_rate", "trade_rate"]]
    z_scores = (rates - rates.mean()) / rates.std()
    residuals = z_scores - z_scores.groupby(managers.segment).transform("mean")
    assert set(managers.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() < 0.42 * (z_scores**2).sum().sum()
    assert z_scores.sum(axis=1).groupby(managers.segment).mean().is_monotonic_increasing


def test_activity_rates_count_each_transaction_once_per_roster(spark, awkward_dir):
    weeks_by_league = Counter(
        row["league_id"] for row in query_relation("week_horizon", awkward_dir)
    )
    owners = {}
    weeks_by_user = Counter()
    txn_counts = Counter()
    for row in query_relation("users_table", awkward_dir):
        if row["roster_id"] is not None and row["league_id"] in weeks_by_league:
            owners[row["league_id"], row["roster_id"]] = row["user_id"]
            weeks_by_user[row["user_id"]] += weeks_by_league[row["league_id"]]
    for row in query_relation("loaded_transactions", awkward_dir):
        for roster_id in set(row["roster_ids"] or []):
            txn_counts[owners.get((row["league_id"], roster_id)), row["type"]] += 1
    assert bag(predictions.manager_segments(spark, awkward_dir).drop("segment")) == bag(
        (
            user,
            n,
            *[
                txn_counts[user, txn_type] / n
                for txn_type in ("waiver", "free_agent", "trade")
            ],
        )
        for user, n in weeks_by_user.items()
    )


@pytest.mark.parametrize("managers", [0, 1, 5])
def test_managers_with_identical_rates_share_a_segment(managers):
    ddl = "waiver_rate double, free_agent_rate double, trade_rate double"
    segmented_df = segments.segment_managers(make_df([(0.5, 0.0, 0.0)] * managers, ddl))
    assert [row.segment for row in segmented_df.collect()] == [0] * managers


@pytest.fixture
def medium(spark, sample_data) -> LeagueTables:
    return LeagueTables.open(spark, str(sample_data / "sf0.01"))


def overwrite_from_week(df, start_week, column, value, season=LAST_SEASON):
    """Overwrite a column from `start_week` onward within the given season."""
    should_overwrite = (col("season") == season) & (col("week") >= start_week)
    return df.withColumn(column, when(should_overwrite, value).otherwise(col(column)))


def assert_same_predictions(left_df, right_df, key_length):
    """Assert that the last column of both DataFrames is approximately equal for each key."""
    left, right = (
        {row[:key_length]: row[-1] for row in df.collect()}
        for df in (left_df, right_df)
    )
    assert len(set(left.values())) > 1
    assert left == pytest.approx(right, abs=1e-6)


def test_forecast_covers_expected_rows_without_leakage(awkward, awkward_dir):
    points = defaultdict(list)
    for row in query_relation("results_table", awkward_dir):
        if row["season"] == LAST_SEASON and row["points"] is not None:
            points[row["week"], row["player_id"]].append(row["points"])
    expected = {}
    for (week, player), values in points.items():
        prior_means = [
            mean(scores)
            for (w, p), scores in points.items()
            if p == player and w < week
        ]
        if len(prior_means) >= 3:
            expected[week, player] = pytest.approx((mean(values), mean(prior_means)))
    results = materialize(awkward.results)
    forecast = player_form.forecast_points(results)
    assert {row[1:3]: row[3:5] for row in forecast.collect()} == expected
    perturbed_forecast = player_form.forecast_points(
        overwrite_from_week(results, 7, "points", 99)
    )
    assert_same_predictions(
        forecast.where("week <= 7"), perturbed_forecast.where("week <= 7"), 3
    )


def test_game_odds_cover_expected_games_without_leakage(awkward, awkward_dir):
    scores = materialize(awkward.scores)
    odds = team_odds.predict_game_odds(scores)
    assert bag(odds.drop("win_probability")) == bag(
        (*[game[name] for name in odds.columns[:4]], game["result"] == "win")
        for game in query_relation("game_outcomes", awkward_dir)
        if game["season"] == LAST_SEASON
        and game["week"] >= 4
        and game["roster_id_root"] < game["roster_id_challenger"]
    )
    perturbed_odds = team_odds.predict_game_odds(
        overwrite_from_week(scores, 7, "points", col("roster_id"))
    )
    assert_same_predictions(
        odds.where("week <= 7"), perturbed_odds.where("week <= 7"), 4
    )


def test_claim_odds_do_not_leak_outcomes_or_current_week_points(medium):
    moves = materialize(medium.moves)
    results = materialize(medium.results)
    moves = moves.where("season < 2024 OR week <= 3")
    failed_status = when(col("status") != "pending", "failed")
    perturbed_inputs = (
        overwrite_from_week(moves, 1, "status", failed_status, 2024),
        overwrite_from_week(results, 3, "points", 9, 2024),
    )
    assert_same_predictions(
        waivers.predict_claim_odds(moves, results),
        waivers.predict_claim_odds(*perturbed_inputs),
        1,
    )


def test_playoff_odds_do_not_leak_later_weeks_or_holdout_standings(medium):
    games = materialize(medium.games.where("season <= 2023"))
    standings = medium.feeds["standings"].join(medium.settings, "league_id")
    perturbed_inputs = (
        overwrite_from_week(games, 8, "points_root", 99, 2023),
        overwrite_from_week(
            standings.withColumn("week", lit(1)), 1, "playoff", 1 - col("playoff"), 2023
        ),
    )
    playoff_settings = medium.feeds["playoff_settings"]
    odds = (
        team_odds.predict_playoff_odds(*inputs, playoff_settings)
        for inputs in ((games, standings), perturbed_inputs)
    )
    assert_same_predictions(*odds, 2)


def test_claim_and_playoff_odds_cover_expected_rows(spark, awkward, awkward_dir):
    claims = [
        (
            move["season"],
            move["transaction_id"],
            move["bid"],
            move["status"] == "complete",
        )
        for move in query_relation("free_agent_table", awkward_dir)
        if move["type"] == "waiver"
        and move["bid"] is not None
        and move["status"] != "pending"
    ]
    playoff_flags = defaultdict(set)
    for row in awkward.feeds["standings"].where("playoff IN (0, 1)").collect():
        playoff_flags[row.league_id, row.user_id].add(row.playoff)
    managers = {
        (game["season"], *manager, 1 in playoff_flags[manager])
        for game in query_relation("matchup_table", awkward_dir)
        if game["week"] <= 7
        and (manager := (game["league_id"], game["user_id_root"])) in playoff_flags
    }
    queries = predictions.waiver_claim_model, predictions.playoff_odds_model
    for query, samples in zip(queries, (claims, managers)):
        holdout_rows = [
            sample[1:] for sample in samples if sample[0] == max(samples)[0]
        ]
        assert bag(row[:-1] for row in query(spark, awkward_dir).collect()) == bag(
            holdout_rows
        )


def test_recommendations_do_not_leak_target_week(awkward):
    moves = materialize(awkward.moves)
    results = materialize(awkward.results.where("week <= 4"))
    perturbed_inputs = overwrite_from_week(
        moves, 4, "player_add", "DEF"
    ), overwrite_from_week(results, 4, "points", 99)
    recommendations = bag(waivers.recommend_pickups(moves, results))
    assert recommendations and recommendations == bag(
        waivers.recommend_pickups(*perturbed_inputs)
    )


def test_single_season_falls_back_to_baseline_and_even_odds(awkward):
    is_last_season = col("season") == LAST_SEASON
    forecast = player_form.forecast_points(
        awkward.results.where(is_last_season)
    ).collect()
    assert forecast and all(row.predicted == row.baseline for row in forecast)
    odds = team_odds.predict_game_odds(awkward.scores.where(is_last_season)).collect()
    assert {row.win_probability for row in odds} == {0.5}


@pytest.mark.parametrize(
    "cases",
    [
        [(1, True)],
        [(0, False)] * 2,
        [(None, True), (None, False)],
        [(0, False), (9, True)],
    ],
)
def test_degenerate_training_data_yields_valid_probabilities(cases):
    df = make_df(cases, "x int, won boolean")
    scored_df = fit_and_score_logistic(df, df, [col("x"), col("x") * 2, lit(1)], "won")
    assert all(0 <= row.prediction <= 1 for row in scored_df.collect())
