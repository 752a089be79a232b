"""Tests for Elo and power ratings against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from rosterlake.operators.elo import compute_manager_elo
from rosterlake.operators.power_ratings import power_ratings
from tests.helpers import make_df

DDL = """league_id string, season int, week int,
    roster_id_root long, user_id_root string, points_root decimal(16,2),
    roster_id_challenger long, user_id_challenger string, points_challenger decimal(16,2)"""


@pytest.fixture(scope="module")
def games():
    """Return games, one row per side, with ties, byes, rematches and a user with many rosters."""
    rng, rows = random.Random(5), []
    for league, (season, size) in enumerate(
        [(2021, 4), (2021, 12), (2023, 6), (2023, 2)]
    ):
        owners = [rng.choice(["house", "house", *"abcdefg"]) for _ in range(size)]
        for week in (1, 2, 10):
            active_ids = rng.sample(range(size), size)[rng.choice([0, 0, 2]) :]
            teams = [
                (r, owners[r], Decimal(rng.randint(-1, 4)) * 1001 / 100)
                for r in active_ids
            ]
            for team, opponent in zip(teams[::2], teams[1::2]):
                week_key = (str(league), season, week)
                rows += [(*week_key, *team, *opponent), (*week_key, *opponent, *team)]
    return make_df(rows, DDL)


@pytest.mark.parametrize("opponents_per_shard", [100, 1])
def test_elo_applies_weekly_updates_in_order(games, opponents_per_shard):
    rows = [
        row for row in games.collect() if row.user_id_root != row.user_id_challenger
    ]
    ratings = defaultdict(lambda: 1500.0)
    peaks = defaultdict(lambda: 1500.0)
    for season_week in sorted({(row.season, row.week) for row in rows}):
        residuals = defaultdict(list)
        for row in rows:
            if (row.season, row.week) == season_week:
                margin = row.points_root - row.points_challenger
                rating_diff = (
                    ratings[row.user_id_challenger] - ratings[row.user_id_root]
                )
                actual = 0.5 if margin == 0 else float(margin > 0)
                residuals[row.user_id_root].append(
                    actual - 1 / (1 + 10 ** (rating_diff / 400))
                )
        for user, values in residuals.items():
            ratings[user] += 32 * mean(values)
            peaks[user] = max(peaks[user], ratings[user])
    game_counts = Counter(row.user_id_root for row in rows)

    result = compute_manager_elo(
        games, opponents_per_shard=opponents_per_shard
    ).collect()
    assert len(result) == len(game_counts)
    for user, *values in result:
        assert values == pytest.approx(
            [game_counts[user], ratings[user], peaks[user]], abs=1e-9
        )


@pytest.mark.parametrize("direct_limit", [100, 4])
def test_power_ratings_satisfy_linear_system(games, direct_limit):
    result = power_ratings(games, direct_limit=direct_limit).collect()
    ratings = {(team.league_id, team.roster_id): team.rating for team in result}
    games_by_team = defaultdict(list)
    for row in games.collect():
        games_by_team[row.league_id, row.roster_id_root].append(row)
    assert len(result) == len(games_by_team)
    for team in result:
        rows = games_by_team[team.league_id, team.roster_id]
        margin = sum(row.points_root - row.points_challenger for row in rows)
        opponent_rating_sum = sum(
            ratings[row.league_id, row.roster_id_challenger] for row in rows
        )
        assert (team.games, team.margin) == (len(rows), margin)
        expected_rating = (100 + float(margin) + opponent_rating_sum) / (len(rows) + 1)
        assert team.rating == pytest.approx(expected_rating, abs=1e-9)


def test_large_league_is_solved_per_division(games, monkeypatch):
    unique_id_cols = {
        name: col(name) + 100 * col("league_id").cast("int")
        for name in ("roster_id_root", "roster_id_challenger")
    }
    divisions = games.withColumns(unique_id_cols)
    expected = {
        team.roster_id: team.rating for team in power_ratings(divisions).collect()
    }

    monkeypatch.delattr("rosterlake.operators.power_ratings._solve_iteratively")
    combined = power_ratings(
        divisions.withColumn("league_id", lit("open")), direct_limit=36
    )
    assert {
        team.roster_id: team.rating for team in combined.collect()
    } == pytest.approx(expected)


def test_empty_input_returns_no_ratings():
    assert compute_manager_elo(make_df([], DDL)).isEmpty()
    assert power_ratings(make_df([], DDL)).isEmpty()
