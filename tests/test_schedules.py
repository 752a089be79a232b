"""Tests for round-robin invariants, and for schedule checks against a pure Python reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from rosterlake.jobs import scheduling
from rosterlake.operators import drafts, fixtures
from rosterlake.operators.drafts import SchedulePolicy
from rosterlake.operators.schedule_search import check_schedules, search_schedules
from rosterlake.sources.schemas import SCHEMAS
from tests.helpers import bag, make_df

TEAMS_DDL = "league_id string, team string"


def make_leagues(sizes):
    return {
        f"L{n}": [f"team {i:03d}" for i in range(size)] for n, size in enumerate(sizes)
    }


def team_rows(leagues):
    return [(league, team) for league, teams in leagues.items() for team in teams]


def group_games_by_league(schedule):
    games = defaultdict(list)
    for game in schedule.collect():
        games[game.league_id].append(game)
    return games


def assert_everyone_plays_once_a_week(games, teams, weeks=14):
    slots = range((len(teams) + 1) // 2)
    assert sorted((g.week, g.slot) for g in games) == [
        (week, slot) for week in range(1, weeks + 1) for slot in slots
    ]
    assert all(g.team_b is None or g.team_a < g.team_b for g in games)
    appearances = [
        (g.week, team) for g in games for team in (g.team_a, g.team_b) if team
    ]
    assert sorted(appearances) == [
        (w, team) for w in range(1, weeks + 1) for team in sorted(teams)
    ]


def assert_balanced(games, teams):
    pair_counts = Counter((g.team_a, g.team_b) for g in games)
    for pairs in (combinations(sorted(teams), 2), [(team, None) for team in teams]):
        counts = [pair_counts[pair] for pair in pairs]
        assert max(counts) - min(counts) <= 1


def failed_checks(games, rules):
    weeks_by_pair = defaultdict(list)
    for game in sorted(games, key=lambda game: game.week):
        if game.team_b:
            weeks_by_pair[frozenset([game.team_a, game.team_b])].append(game.week)
    marquee_pairs = {frozenset(rule[2:4]) for rule in rules if rule[1] == "marquee"}
    first_weeks = {
        weeks_by_pair[pair][0] for pair in marquee_pairs if weeks_by_pair[pair]
    } - {1, 14}
    check_results = {
        "marquee": len(first_weeks) == len(marquee_pairs),
        "pinned": all(
            r[4] in weeks_by_pair[frozenset(r[2:4])] for r in rules if r[1] == "pinned"
        ),
        "rematch": all(
            b - a > 3 for weeks in weeks_by_pair.values() for a, b in pairwise(weeks)
        ),
    }
    return [check for check, passed in check_results.items() if not passed]


def test_round_robin_with_four_teams():
    schedule = fixtures.build_round_robin(
        make_df([("L", team) for team in "cadb"], TEAMS_DDL)
    )
    games = [g.team_a + g.team_b for g in schedule.orderBy("week", "slot").collect()]
    assert games == ["ad", "bc", "cd", "ab", "bd", "ac"]


def test_pivot_schedule_wraps_week_across_rows():
    schedule = fixtures.build_round_robin(
        make_df([("L", team) for team in "abcde"], TEAMS_DDL), weeks=1
    )
    assert bag(fixtures.pivot_schedule(schedule, games_per_line=2)) == bag(
        [("L", 1, 1, "a (bye)", "b vs e"), ("L", 1, 2, "c vs d", None)]
    )


@pytest.mark.parametrize("weeks", [14, 3])
def test_season_schedule_follows_round_robin_cycles(weeks):
    leagues = make_leagues([1, 2, 3, 4, 5, 8, 11, 12, 16, 101])
    schedules = group_games_by_league(
        fixtures.build_season_schedule(make_df(team_rows(leagues), TEAMS_DDL), weeks)
    )
    assert set(schedules) == set(leagues) - {"L0"}
    for league, games in schedules.items():
        size = len(leagues[league])
        assert_everyone_plays_once_a_week(games, leagues[league], weeks)
        cycle_weeks = size + size % 2 - 1
        assert len(
            {((g.week - 1) // cycle_weeks, g.team_a, g.team_b) for g in games}
        ) == len(games)


def test_schedule_randomization_depends_only_on_seed_league_and_cycle():
    rows = team_rows(make_leagues([10] * 20))
    schedules = group_games_by_league(
        fixtures.build_season_schedule(make_df(rows, TEAMS_DDL), seed=1)
    )

    def get_pairs(games, week):
        return frozenset((g.team_a, g.team_b) for g in games if g.week == week)

    assert len({get_pairs(games, 1) for games in schedules.values()}) >= 18
    assert (
        sum(get_pairs(games, 1) == get_pairs(games, 10) for games in schedules.values())
        <= 1
    )
    single_league_df = make_df(rows[:10][::-1], TEAMS_DDL)
    assert bag(fixtures.build_season_schedule(single_league_df, seed=1)) == bag(
        schedules["L0"]
    )
    assert bag(fixtures.build_season_schedule(single_league_df, seed=2)) != bag(
        schedules["L0"]
    )


def test_search_satisfies_typical_rules():
    rng = random.Random(11)
    leagues = make_leagues([8] * 72 + [9, 10, 11, 12, 14, 16] * 24 + [301])
    rules = defaultdict(list)
    for league, teams in leagues.items():
        marquee_pairs = rng.sample(
            list(combinations(teams[: rng.choice([4, 8])], 2)), 4
        )
        rules[league] += [(league, "marquee", *pair, None) for pair in marquee_pairs]
        # The first week of the second cycle is the hardest one to pin a marquee pair to.
        week = rng.choice([min(len(teams), 13), rng.randint(2, 13)])
        pinned_pair = rng.choice([marquee_pairs[0][::-1], rng.sample(teams, 2)])
        rules[league].append((league, "pinned", *pinned_pair, week))
    rules_df = make_df(sum(rules.values(), []), SCHEMAS["schedule_rules"])

    schedules = group_games_by_league(
        search_schedules(make_df(team_rows(leagues), TEAMS_DDL), rules_df)
    )
    for league, teams in leagues.items():
        assert_everyone_plays_once_a_week(schedules[league], teams)
        assert_balanced(schedules[league], teams)
        assert failed_checks(schedules[league], rules[league]) == []


def test_infeasible_rules_yield_balanced_schedule_and_report_failed_checks(warehouse):
    rng = random.Random(12)
    leagues = make_leagues([2, 3, 4, 5, 6, 7, 8, 12, 20] * 8)
    rules = {
        league: [
            (league, kind, *rng.choices([*teams, "stranger"], k=2), rng.randint(0, 15))
            for kind in rng.choices(
                ["marquee", "pinned"], k=rng.choice([0, 1, 3, 8, 50])
            )
        ]
        for league, teams in leagues.items()
    }
    teams = make_df(team_rows(leagues), TEAMS_DDL)
    rules_df = make_df(sum(rules.values(), []), SCHEMAS["schedule_rules"])

    published = scheduling.publish_drawn_schedules(teams, rules_df, warehouse, seed=4)
    schedules = group_games_by_league(published)
    expected_failures = []
    for league, team_names in leagues.items():
        assert_everyone_plays_once_a_week(schedules[league], team_names)
        assert_balanced(schedules[league], team_names)
        failed = failed_checks(schedules[league], rules[league])
        assert {game.passed for game in schedules[league]} == {not failed}
        expected_failures += [(league, check) for check in failed]
    failures_df = warehouse.read(scheduling.DRAWN_FAILURES_TABLE)
    assert bag(failures_df.select("league_id", "failed_check")) == bag(
        expected_failures
    )
    rerun_df = search_schedules(teams.repartition(5), rules_df.repartition(3), seed=4)
    assert bag(rerun_df) == bag(warehouse.read(scheduling.DRAWN_SCHEDULES_TABLE))


def test_many_rules_are_satisfied_by_construction_and_failures_include_reason(
    warehouse,
):
    sizes = {
        "rivals": 100,
        "crowded": 100,
        "booked": 8,
        "stranger": 8,
        "tiny": 4,
        "knot": 400,
    }
    leagues = dict(zip(sizes, make_leagues(sizes.values()).values()))
    team_names = leagues["rivals"]
    pairs = list(zip(team_names[::2], team_names[1::2]))
    constraints_by_league = {
        "rivals": [
            *((pair, 5 + n % 2) for n, pair in enumerate(pairs[:24])),
            (pairs[24], None),
        ],
        "crowded": [(pair, None) for pair in pairs[:15]],
        "booked": [(team_names[:2], 3), (team_names[1:3], 3)],
        "stranger": [((team_names[0], "nobody"), None)],
        "knot": [(team_names[n : n + 2], 2 + n % 2) for n in range(8)],
    }
    rules = [
        (league, "pinned" if week else "marquee", *pair, week)
        for league, constraints in constraints_by_league.items()
        for pair, week in constraints
    ]
    inputs = make_df(team_rows(leagues), TEAMS_DDL), make_df(
        rules, SCHEMAS["schedule_rules"]
    )
    schedules = group_games_by_league(
        scheduling.publish_drawn_schedules(*inputs, warehouse, attempts=10)
    )
    assert {(game.team_a, game.team_b) for game in schedules["crowded"]} >= set(
        pairs[:15]
    )
    assert bag(warehouse.read(scheduling.DRAWN_FAILURES_TABLE)) == bag(
        [
            ("crowded", "marquee", True, "there are more pairs than open weeks"),
            ("booked", "pinned", True, "a team has two games in one week"),
            ("stranger", "marquee", True, "a pair isn't two teams of the league"),
            ("tiny", "rematch", True, "there are too few teams"),
            ("knot", "pinned", False, "gave up after 10 seatings"),
        ]
    )


def test_policy_controls_forbidden_weeks_and_rematch_gap():
    weeks = [["ad", "bc"], ["cd", "ab"], ["bd", "ac"], ["ad", "bc"]]
    draft = ("L", 1, [[list(game) for game in games] for games in weeks])
    games = drafts.explode_draft_games(make_df([draft], SCHEMAS["schedule_candidates"]))
    rules_df = make_df([("L", "marquee", "d", "a", None)], SCHEMAS["schedule_rules"])
    lenient_policy = SchedulePolicy(forbidden_weeks=(), quick_rematch_gap=2)
    assert check_schedules(games, rules_df).first() == (
        "L",
        False,
        True,
        3,
        False,
        False,
    )
    assert check_schedules(games, rules_df, lenient_policy).first() == (
        "L",
        True,
        True,
        3,
        True,
        True,
    )


def test_season_schedule_rejects_zero_weeks():
    with pytest.raises(ValueError):
        fixtures.build_season_schedule(make_df([], TEAMS_DDL), weeks=0)
