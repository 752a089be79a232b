"""Tests for final placements in hand-built brackets. Week 1 scores make each seed its roster ID."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rosterlake import LeagueTables
from rosterlake.cli import main
from rosterlake.jobs.prize_sheets import DERIVED_PODIUM_TABLE, DERIVED_STANDINGS_TABLE
from rosterlake.operators.playoffs import find_sheet_issues, with_prizes
from rosterlake.plans.prizes import historical_profit
from rosterlake.plans.quality import standings_sheet_audit
from rosterlake.plans.records import playoff_final_placements
from rosterlake.session import materialize
from rosterlake.sources.schemas import SCHEMAS
from tests.awkward import START_TIME
from tests.helpers import make_arrow_table, bag, make_df

ROSTERS = range(1, 13)
SEMIFINALS = [(4, 1), (2, 3)]
# League ID -> (playoff team count, winners bracket, consolation bracket). Brackets list games by week
# as (winner, loser). An optional third value sets the loser's score; the winner always scores 50.
LEAGUES = {
    "six": (
        6,
        [[(6, 3), (4, 5)], [(6, 2), (1, 4), (5, 3)], [(6, 1), (2, 4, 50)]],
        [[(10, 7), (8, 9)], [(10, 8)]],
    ),
    "four": (4, [SEMIFINALS, [(4, 2), (3, 1)]], [[(6, 5)]]),
    "outdated field": (6, [[(7, 1)]], []),
    "no final": (4, [SEMIFINALS], []),
    "no score": (4, [[(4, 1, None), (2, 3)], [(4, 2), (3, 1)]], []),
    "no games": (4, [], []),
    "no playoffs": (0, [], []),
    "no field": (None, [], []),
}


def playoff_rows(league_id, brackets):
    for bracket, weeks in zip(("winners", "consolation"), brackets):
        for week, games in enumerate(weeks, 2):
            for matchup_id, (winner, loser, *loser_score) in enumerate(games):
                for roster_id, points in (
                    (winner, 50),
                    (loser, loser_score[0] if loser_score else 40),
                ):
                    yield league_id, week, roster_id, bracket, matchup_id, points, START_TIME


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    teams = [(league, roster) for league in LEAGUES for roster in ROSTERS]
    tables = {
        "leagues": [(league, "2023", "complete", None, (2, 0)) for league in LEAGUES],
        "season_state": [("2024", 1)],
        "league_users": [
            (league, f"u{roster}", f"team {roster}") for league, roster in teams
        ],
        "rosters": [(league, roster, f"u{roster}") for league, roster in teams],
        "matchups": [
            (lg, 1, n, n % 6, ["p"], [("p", 100 - n)], START_TIME) for lg, n in teams
        ],
        "playoff_settings": [
            (league, field_size) for league, (field_size, *_) in LEAGUES.items()
        ],
        "playoff_matchups": [
            row
            for league, (_, *brackets) in LEAGUES.items()
            for row in playoff_rows(league, brackets)
        ],
    }
    data_dir = tmp_path_factory.mktemp("playoffs")
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def placements(spark, folder):
    return materialize(playoff_final_placements(spark, folder))


@pytest.mark.parametrize(
    "league, leaders, decided_by, field, champions, consoled",
    [
        ("six", [6, 1, 2, 4, 5, 3, 10, 8, 7, 9], "ggssggggssss", 6, [6], [10]),
        ("four", [4, 2, 3, 1, 6, 5], "ggggggssssss", 4, [4], [6]),
        ("outdated field", [7], "ggssssssssss", 2, [7], []),
        ("no final", [2, 4, 1, 3], "uuuussssssss", 4, [], []),
        ("no score", [4, 1, 2, 3], "uuuussssssss", 4, [], []),
        ("no games", [], "uuuussssssss", 4, [], []),
        ("no playoffs", [], "ssssssssssss", 0, [], []),
        ("no field", [], "uuuuuuuuuuuu", None, [], []),
    ],
)
def test_placements(
    placements, league, leaders, decided_by, field, champions, consoled
):
    standings = (
        placements.filter(placements.league_id == league).orderBy("placement").collect()
    )
    assert [team.placement for team in standings] == [*ROSTERS]
    assert [team.roster_id for team in standings] == [
        *dict.fromkeys([*leaders, *ROSTERS])
    ]
    assert all(team.seed == team.roster_id for team in standings)
    assert "".join(team.decided_by[0] for team in standings) == decided_by
    assert [team.playoff for team in standings] == [
        field and int(n <= field) for n in ROSTERS
    ]
    assert [team.roster_id for team in standings if team.champion] == champions
    assert [team.roster_id for team in standings if team.consolation_winner] == consoled


def test_derived_sheets_split_prize_pool_and_source_sheets_take_precedence(
    spark, folder, warehouse
):
    main(["derive-sheets", folder, warehouse.root])
    podium = warehouse.read(DERIVED_PODIUM_TABLE)
    assert podium.dtypes == make_df([], SCHEMAS["podium"]).dtypes
    assert (
        warehouse.read(DERIVED_STANDINGS_TABLE).dtypes
        == make_df([], SCHEMAS["standings"]).dtypes
    )
    expected_podiums = {
        "six": [6, 1, 2, 10],
        "four": [4, 2, 3, 6],
        "outdated field": [7, 1],
    }
    assert bag(podium.select("season", "placement", "user_id", "payout")) == bag(
        (league, place, f"u{roster}", payout)
        for league, rosters in expected_podiums.items()
        for place, roster, payout in zip((1, 2, 3, 4), rosters, (252, 126, 42, 0))
    )

    def get_total_payout():
        return (
            historical_profit(spark, warehouse.root).groupBy().sum("payout").first()[0]
        )

    warehouse.append("users", LeagueTables.open(spark, folder).users)
    assert get_total_payout() == 420 + 420 + 378
    warehouse.append(
        "podium", make_df([("S", 2023, 1, "team 1", "u1", 99)], SCHEMAS["podium"])
    )
    assert get_total_payout() == 99


def test_payouts_never_exceed_prize_pool(placements):
    league_df = placements.filter("league_id = 'four'")
    payouts = with_prizes(league_df, league_df.limit(1), Decimal("0.05"), (34, 33, 33))
    assert payouts.groupBy().sum("payout").first()[0] == Decimal("0.03")
    with pytest.raises(ValueError, match="shares"):
        with_prizes(league_df, league_df, 35, (60, 30, 11))


def test_detects_each_standings_sheet_issue_type(placements):
    entries = [
        (1, "u4", 1),
        (2, "u2", 1),
        (2, "u2", 1),
        (3, "u3", 0),
        (3, None, 1),
        (5, "u6", None),
    ]
    entries += [(6, "u5", 0), (7, "not checked", 1)]
    rows = [
        ("four", None, place, None, user, None, playoff)
        for place, user, playoff in entries
    ]
    issues = find_sheet_issues(
        placements.filter("league_id = 'four'"), make_df(rows, SCHEMAS["standings"])
    )
    assert bag(issues.drop("league_id", "user_id")) == bag(
        [
            (2, 2, 2, "repeated"),
            (3, 3, 2, "user"),
            (4, 1, 0, "missing"),
            (5, 6, 1, "playoff"),
        ]
    )


def test_sample_sheet_champions_mostly_match_derived_champions(spark, sample_data):
    sample_dir = str(sample_data / "sf0.01")
    mismatches = standings_sheet_audit(spark, sample_dir).filter(
        "placement = 1 and issue = 'user'"
    )
    champions = (
        LeagueTables.open(spark, sample_dir).feeds["standings"].filter("placement = 1")
    )
    assert mismatches.count() < 0.25 * champions.count()
