"""Validate the sketches and the similarity search against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit

from rosterlake.operators import sketches
from rosterlake.operators.similarity import similar_rosters
from rosterlake.plans import market, players
from tests.helpers import bag, make_df, query_relation


def test_reach_is_exact_for_small_counts(spark, awkward_dir):
    users_by_player_season = defaultdict(list)
    for row in query_relation("player_results", awkward_dir):
        for season in (row["season"], None):
            users_by_player_season[row["player_id"], season].append(row["user_id"])
    expected = [
        (*key, len(users), len(set(users)))
        for key, users in users_by_player_season.items()
    ]
    assert bag(players.approx_player_reach(spark, awkward_dir)) == bag(expected)


def test_reach_counts_distinct_managers_across_seasons(spark):
    results = spark.range(200_000).select(
        lit("p").alias("player_id"),
        (col("id") % 2).alias("season"),
        (floor(col("id") / 2) + col("id") % 2 * 50_000).cast("string").alias("user_id"),
    )
    reach = sketches.estimate_player_reach(
        sketches.build_reach_sketches(results)
    ).collect()
    assert {row.season: row.managers for row in reach} == pytest.approx(
        {0: 100_000, 1: 100_000, None: 150_000}, rel=0.04
    )


def assert_quantiles_within_rank_error(quantiles, scores):
    assert len(quantiles) == len(scores) * len(sketches.PERCENTILES)
    for row in quantiles:
        sorted_scores = sorted(scores[row.season, row.week])
        rank = row.percentile / 100 * len(sorted_scores)
        tolerance = 0.002 * len(sorted_scores) + 1
        assert row.teams == len(sorted_scores) and row.points in sorted_scores
        assert bisect_left(sorted_scores, row.points) <= rank + tolerance
        assert bisect_right(sorted_scores, row.points) >= rank - tolerance


def test_quantiles_of_small_weeks_with_ties(spark, awkward_dir):
    scores = defaultdict(list)
    for row in query_relation("team_week_scores", awkward_dir):
        scores[row["season"], row["week"]].append(row["points"])
    assert_quantiles_within_rank_error(
        players.approx_score_quantiles(spark, awkward_dir).collect(), scores
    )


def test_quantiles_of_a_large_week():
    rng = random.Random(2)
    points = [round(rng.lognormvariate(4, 1), 2) for _ in range(60_000)]
    scores = make_df(
        [(2024, 1, value) for value in points], "season int, week int, points double"
    )
    quantiles = sketches.score_quantiles(scores.repartition(6)).collect()
    assert_quantiles_within_rank_error(quantiles, {(2024, 1): points})


def assert_heavy_hitters(estimates, exact_counts):
    season_totals = Counter()
    for (season, _), count in exact_counts.items():
        season_totals[season] += count
    reported_keys = {(row.season, row.player_id) for row in estimates}
    assert len(reported_keys) == len(estimates)
    assert reported_keys >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.004 * season_totals[key[0]]
    }
    for row in estimates:
        exact_count = exact_counts[row.season, row.player_id]
        assert row.season_pickups == season_totals[row.season]
        assert exact_count >= 0.003 * row.season_pickups
        assert abs(row.pickups - exact_count) <= 0.001 * row.season_pickups


def test_top_pickups_count_each_completed_move_once(spark, awkward_dir):
    exact_counts = Counter(
        (move["season"], move["player_add"])
        for move in query_relation("free_agent_table", awkward_dir)
        if move["status"] == "complete" and move["player_add"]
    )
    assert_heavy_hitters(
        market.approx_top_pickups(spark, awkward_dir).collect(), exact_counts
    )


def test_top_pickups_when_cardinality_exceeds_sketch_capacity():
    exact_counts = Counter({(2024, f"rare {n}"): 1 for n in range(90_000)})
    exact_counts.update({(2024, f"star {n}"): n for n in range(250, 500, 10)})
    moves = make_df(
        exact_counts.elements(), "season int, player_add string"
    ).repartition(3)
    estimates = sketches.top_pickups(
        moves.withColumn("status", lit("complete"))
    ).collect()
    assert_heavy_hitters(estimates, exact_counts)


def assert_near_optimal_similarity(matches, rosters):
    def jaccard(left, right):
        return len(rosters[left] & rosters[right]) / len(rosters[left] | rosters[right])

    assert sorted((r.season, r.league_id, r.roster_id) for r in matches) == sorted(
        rosters
    )
    optimal_total = 0
    for row in matches:
        team = (row.season, row.league_id, row.roster_id)
        candidates = [
            other for other in rosters if other[0] == team[0] and other[1] != team[1]
        ]
        optimal_total += max((jaccard(team, other) for other in candidates), default=0)
        match = (row.season, row.match_league_id, row.match_roster_id)
        assert row.players == len(rosters[team])
        if row.match_league_id is None:
            assert (row.match_roster_id, row.similarity) == (None, 0)
        else:
            assert match in candidates and row.similarity == jaccard(team, match) > 0
    assert sum(row.similarity for row in matches) >= 0.9 * optimal_total


def test_similar_rosters_on_edge_case_and_sample_leagues(
    spark, awkward_dir, sample_data
):
    for data_dir in (awkward_dir, str(sample_data / "sf0.01")):
        rosters = defaultdict(set)
        for row in query_relation("player_results", data_dir):
            if row["week"] == 1:
                rosters[row["season"], row["league_id"], row["roster_id"]].add(
                    row["player_id"]
                )
        assert_near_optimal_similarity(
            players.similar_rosters(spark, data_dir).collect(), rosters
        )


def test_similar_rosters_match_across_leagues_despite_many_identical_rosters():
    rosters = {(2024, "open", roster_id): set("abcde") for roster_id in range(300)}
    rosters |= {(2024, "small", 1): set("abcdx"), (2024, "small", 2): set("yz")}
    lineups = make_df(
        [
            (*team, 1, dict.fromkeys(player_ids, 0))
            for team, player_ids in rosters.items()
        ],
        "season int, league_id string, roster_id long, week int, players_points map<string, int>",
    )
    assert_near_optimal_similarity(similar_rosters(lineups).collect(), rosters)


def test_similar_rosters_are_independent_of_partitioning(configure):
    rng = random.Random(5)
    leagues = rng.choices(["open"] * 8 + [*"abcdef"], k=150)
    lineups = make_df(
        [
            (
                2024,
                league,
                roster_id,
                1,
                dict.fromkeys(rng.sample("abcdefghijklmnop", 5), 0),
            )
            for roster_id, league in enumerate(leagues)
        ],
        "season int, league_id string, roster_id long, week int, players_points map<string, int>",
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    results = []
    for num_partitions in ("1", "4", "64"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(bag(similar_rosters(lineups, orderings=2)))
    assert results[0] == results[1] == results[2]
