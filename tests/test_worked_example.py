"""Tests on two synthetic leagues small enough to verify by hand. Names and IDs are fictional."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from rosterlake import Feeds, LeagueTables
from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.operators import payouts, records, top_scores
from rosterlake.operators.lineups import match_starters_by_substring
from rosterlake.operators.membership import explode_horizon_weeks
from rosterlake.operators.payouts import PrizeRules
from rosterlake.sources.schemas import SCHEMAS
from tests.helpers import bag, make_df

NOON = datetime(2022, 9, 20, 12, tzinfo=UTC)


def lineup(league_id, week, roster_id, matchup_id, starter, points, bench=()):
    players = [
        (player, Decimal(str(score))) for player, score in [(starter, points), *bench]
    ]
    return league_id, week, roster_id, matchup_id, [starter], players, NOON


def make_transaction(
    txn_id, league_id, week, txn_type, roster_ids, status="complete", **payload
):
    base_fields = {
        "transaction_id": txn_id,
        "league_id": league_id,
        "week": week,
        "type": txn_type,
    }
    timestamps = {"created": NOON, "fetched_at": NOON}
    return {
        **base_fields,
        **timestamps,
        "status": status,
        "roster_ids": roster_ids,
        **payload,
    }


def convert_to_decimals(rows, *column_indices):
    return [
        tuple(
            Decimal(value) if i in column_indices else value
            for i, value in enumerate(row)
        )
        for row in rows
    ]


NAMES = {"u1": "ash", "u2": "birch", "u3": "cedar", "u4": "dune", "u5": "elm"}
INPUTS = {
    "leagues": [
        ("A", "2021", "complete", None, (3, 2)),
        ("B", "2022", "in_season", "A", (3, 0)),
    ],
    "season_state": [("2022", 2)],
    "league_users": [("A", *user) for user in NAMES.items()]
    + [("B", user, NAMES[user]) for user in ("u1", "u2", "u3")],
    "rosters": [
        ("A", *roster) for roster in enumerate(["u1", "u2", "u3", "u4", None], 1)
    ]
    + [("B", *roster) for roster in enumerate(["u2", "u1", "u3"], 1)],
    "matchups": [
        lineup("A", 1, 1, 1, "101", 20.5, bench=[("10", 7)]),
        lineup("A", 1, 2, 1, "202", 22),
        lineup("A", 1, 3, 2, "303", 15),
        lineup("A", 1, 4, 2, "DEF", 15),
        lineup("A", 1, 5, 3, "505", 99),
        lineup("A", 2, 1, 1, "202", 30),
        lineup("A", 2, 3, 1, "303", 12.25),
        lineup("A", 2, 2, 2, "101", 30),
        lineup("A", 2, 4, 2, "DEF", -1),
        lineup("A", 3, 1, 1, "202", 50),
        lineup("B", 1, 1, 1, "101", 10),
        lineup("B", 1, 2, 1, "202", 11),
        lineup("B", 1, 3, None, "303", 40),
    ],
    "league_transactions": [
        make_transaction(
            *("t1", "A", 2, "trade", [1, 2]),
            adds={"202": 1, "101": 2},
            drops={"202": 2, "101": 1, "10": 1},
            waiver_budget=[(1, 2, 5)],
        ),
        make_transaction(
            *("t2", "A", 2, "waiver", [3], "failed"),
            adds={"909": 3, "808": 3},
            settings=(7,),
            metadata={"notes": "outbid"},
        ),
        make_transaction("t3", "A", 2, "free_agent", [4], adds={}, drops={"707": 4}),
        make_transaction("t4", "B", 1, "waiver", [1], adds={"606": 1}, settings=(3,)),
        make_transaction("t5", "B", 1, "trade", [1, 2], waiver_budget=[(1, 2, 9)]),
        make_transaction("t6", "B", 1, "commissioner", [2]),
    ],
    "player_docs": [
        ("101", NOON, '{"player_id": "101", "full_name": "Player One", "age": 25}'),
        ("202", NOON, '{"player_id": "202", "full_name": null}'),
        ("DEF", NOON, '{"player_id": "DEF"}'),
    ],
    "podium": convert_to_decimals(
        [
            ("S1", 2021, 1, "birch", "u2", 100),
            ("S1", 2021, 2, "ash", "u1", 50),
            ("S1", 2021, 3, "cedar", "u3", 25),
            ("S1", 2021, 4, "dune", "u4", 0),
            ("S2", 2022, 1, "ash", "u1", 70),
            ("S2", 2022, 2, "birch", "u2", 35),
            ("S0", 2018, 1, "ash", "u1", 200),
            ("S0", 2018, 2, None, None, 35),
        ],
        5,
    ),
    "standings": convert_to_decimals(
        [
            ("A", 2021, 1, "birch", "u2", 100, 1),
            ("A", 2021, 2, "ash", "u1", 50, 1),
            ("A", 2021, 3, "cedar", "u3", 25, 1),
            ("A", 2021, 4, "dune", "u4", 0, 0),
            ("B", 2022, 1, "ash", "u1", 70, 1),
            ("B", 2022, 2, "birch", "u2", 35, 1),
            ("B", 2022, 3, "cedar", "u3", 0, 1),
        ],
        5,
    ),
    "payouts": convert_to_decimals(
        [
            ("1", 150, 120, 125),
            ("2", 75, 70, 50),
            ("3", 25, 40, 25),
            ("Bonus", 0, 20, 50),
            ("Total", 250, 250, 250),
        ],
        *(1, 2, 3),
    ),
}


@pytest.fixture(scope="module")
def tables() -> LeagueTables:
    input_dfs = {name: make_df(rows, SCHEMAS[name]) for name, rows in INPUTS.items()}
    return LeagueTables(Feeds.of(**input_dfs))


@pytest.fixture(scope="module")
def accounts(tables):
    return tables.members, tables.feeds["podium"], tables.feeds["payouts"]


@pytest.fixture(scope="module")
def winners(tables):
    return top_scores.weekly_winners(tables.contenders)


def test_horizon_ends_before_playoffs_or_current_week(tables):
    weeks_df = explode_horizon_weeks(tables.horizon).select("league_id", "week")
    assert bag(weeks_df) == bag([("A", 1), ("A", 2), ("B", 1)])


def test_career_records_count_ties_as_losses_and_sort_by_wins_descending(tables):
    assert list(
        map(
            tuple,
            cast_decimals_to_double(records.career_records(tables.games)).collect(),
        )
    ) == [
        ("ash", 2, 1, 61.5, 20.5, 1),
        ("birch", 2, 1, 62.0, 62 / 3, 1),
        ("cedar", 0, 2, 27.25, 13.625, 3),
        ("dune", 0, 2, 14.0, 7.0, 3),
    ]


def test_substring_matching_marks_bench_player_as_starter_and_changes_winner(tables):
    matchups_df = match_starters_by_substring(tables.feeds["matchups"])
    substring_tables = LeagueTables(tables.feeds.replacing(matchups=matchups_df))
    assert [
        t.results.filter("is_starter").count() for t in (tables, substring_tables)
    ] == [11, 12]
    assert records.career_records(substring_tables.games).first()[:3] == ("ash", 3, 0)


def test_moves_use_first_entries_and_include_bids_only_for_bidding_leagues(tables):
    assert bag(tables.moves.select(tables.moves.columns[4:])) == bag(
        [
            ("t2", "failed", 7, 3, "909", None, "outbid"),
            ("t3", "complete", None, 4, None, "707", None),
            ("t4", "complete", None, 1, "606", None, None),
        ]
    )


def test_trade_legs_require_both_rosters_and_budget_legs_require_bidding(tables):
    assert bag(tables.trades.select(tables.trades.columns[4:])) == bag(
        [("202", 1, None, 2), ("101", 2, None, 1), (None, 2, 5, 1)]
    )


def test_tied_top_scorers_both_get_weekly_win(winners):
    assert bag(top_scores.wins_by_league(winners)) == bag(
        [("u1", "A", 1), ("u1", "B", 1), ("u2", "A", 2)]
    )


def test_season_scope_selects_weekly_winner_across_leagues():
    contenders_df = make_df(
        [("A", 2021, 1, 1, "u1", "ash", 10), ("B", 2021, 1, 1, "u2", "birch", 12)],
        "league_id string, season int, week int, roster_id long, user_id string, "
        "username string, points int",
    )
    assert bag(
        top_scores.wins_by_user(top_scores.weekly_winners(contenders_df, "season"))
    ) == bag([("u2", 1)])


def test_top_score_is_league_wide_across_matchup_buckets():
    games = {1: [10, 30], 5000: [30, 5], 9000: [20, 1], 9001: [99]}
    teams = [
        (matchup_id, points)
        for matchup_id, scores in games.items()
        for points in scores
    ]
    scores_df = make_df(
        [
            ("A", 2021, 1, roster, f"u{roster}", "name", *team)
            for roster, team in enumerate(teams)
        ],
        "league_id string, season int, week int, roster_id long, user_id string, "
        "username string, matchup_id long, points int",
    )
    top_scorers_df = top_scores.top_scorers(top_scores.contenders(scores_df))
    assert bag(top_scorers_df.select("user_id", "points")) == bag(
        [("u1", 30), ("u2", 30)]
    )


def test_aggregates_weekly_prizes_by_final_placement(tables, winners):
    inputs = top_scores.wins_by_league(winners), tables.feeds["standings"]
    assert bag(payouts.weekly_value_by_placement(*inputs)) == bag(
        [(1, 3, 30, 2, 15), (2, 1, 10, 2, 5), (3, 0, 0, 2, 0), (4, 0, 0, 1, 0)]
    )
    four_seasons_df = payouts.weekly_value_by_placement(*inputs, seasons=4)
    assert four_seasons_df.filter("placement = 1").first().avg_final_payout == 7.5


def test_computes_profit_for_each_payout_scenario(accounts, winners):
    assert bag(
        payouts.scenario_comparison(*accounts, top_scores.wins_by_user(winners))
    ) == bag(
        [
            ("u1", 50, 125, 110, 75),
            ("u2", 65, 125, 110, 75),
            ("u3", -45, -75, -60, -75),
            ("u4", -35, -50, -50, 0),
            ("u5", -35, -50, -50, -50),
        ]
    )


def test_prize_rules_are_configurable(accounts, winners):
    rules = PrizeRules(
        buy_in=10.1, new_buy_in=20, weekly_prize=1, refund=7, first_year=2018
    )
    profits = bag(
        payouts.scenario_comparison(*accounts, top_scores.wins_by_user(winners), rules)
    )
    assert ("u1", Decimal("299.80"), 335, 272, 260) in profits
    assert ("u4", Decimal("-10.10"), -20, -20, -13) in profits


def test_weekly_bonus_and_consolation_profit_options(accounts, winners):
    wins_df = top_scores.wins_by_user(winners)
    winners_only_df = payouts.weekly_bonus_profit(
        *accounts, wins_df, require_weekly_win=True
    )
    assert bag(winners_only_df.select("user_id", "profit")) == bag(
        [("u1", 110), ("u2", 110)]
    )
    scenario_1_df = payouts.consolation_profit(*accounts, payout_column="scenario_1")
    assert scenario_1_df.filter("user_id = 'u1'").first().profit == 125


def test_histogram_bin_edges_are_exact_to_the_cent():
    profits = [
        "-200.01",
        "-200",
        "-175.01",
        "-175",
        "-0.01",
        "0",
        "374.99",
        "375",
        "375.01",
    ]
    profits_df = make_df(
        [(Decimal(profit),) for profit in profits], "hist_profit decimal(12,2)"
    )
    bins = payouts.profit_histogram(profits_df, ["hist_profit"]).collect()
    assert len(bins) == 23
    non_empty_bins = {row.bin_start: row.users for row in bins if row.users}
    assert non_empty_bins == {-200: 2, -175: 1, -25: 1, 0: 1, 350: 2}
