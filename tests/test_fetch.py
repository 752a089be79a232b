"""Test API fetching against mock responses stored in files. No server is started."""

import io
import json
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from rosterlake import LeagueTables
from rosterlake.cli import main
from rosterlake.jobs.archive import extract_undeclared_fields
from rosterlake.sources.api import Api
from rosterlake.sources.landing import read_payloads
from tests.helpers import bag, make_df


def lineup(roster_id, points):
    player_fields = {"starters": ["7"], "players_points": {"7": points}}
    return {"roster_id": roster_id, "matchup_id": 1, **player_fields}


RESPONSES = {
    "state/nfl": {"season": "2024", "week": 3},
    "players/nfl": {"7": {"player_id": "7", "full_name": "Zoë Test"}},
    "league/1": {"league_id": "1", "season": "2024", "settings": {"waiver_type": 2}},
    "league/1/users": [
        {"user_id": f"u{n}", "display_name": f"team {n}"} for n in (1, 2)
    ],
    "league/1/rosters": [{"roster_id": n, "owner_id": f"u{n}"} for n in (1, 2)],
    "league/1/matchups/1": [lineup(1, 10.5), lineup(2, 9)],
    "league/1/matchups/2": [],
    "league/1/transactions/1": [
        {
            "transaction_id": "t1",
            "type": "waiver",
            "created": 1_725_000_000_123,
            "adds": {"9": 1, "8": 1},
            "settings": {"waiver_bid": 4, "seq": 2},
            "leg": 1,
        }
    ],
    "league/1/transactions/2": [],
    **dict.fromkeys(["league/gone", "league/gone/users", "league/gone/rosters"]),
}


@pytest.fixture
def answer(tmp_path):
    def write_responses(responses) -> str:
        for path, document in responses.items():
            file = tmp_path / "host" / f"{path}.json"
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(json.dumps(document))
        return f"{(tmp_path / 'host').as_uri()}/{{path}}.json"

    return write_responses


def test_fetch_then_backfill_missing_weeks(spark, answer, tmp_path):
    landing_dir = str(tmp_path / "landing")
    options = [answer(RESPONSES), landing_dir, "--pause", "0"]
    main(["fetch", *options, "--league", "1", "--league", "1", "--league", "gone"])
    main(["fetch-players", *options])
    tables = LeagueTables.open(spark, landing_dir)
    assert bag(tables.scores.select("week", "points")) == bag([(1, 10.5), (1, 9)])
    assert bag(tables.moves.select("week", "player_add", "bid")) == bag([(1, "9", 4)])
    assert (
        tables.transactions.selectExpr("unix_millis(created)").first()[0]
        == 1_725_000_000_123
    )
    assert tables.players.first().player_name == "Zoë Test"
    payloads = read_payloads(
        spark, f"{landing_dir}/league_transactions", "league_transactions"
    )
    undeclared_fields = extract_undeclared_fields(payloads).select("field", "value")
    assert bag(undeclared_fields) == bag([("leg", "1"), ("settings.seq", "2")])

    answer(
        {"league/1/matchups/1": [], "league/1/matchups/2": [lineup(1, 1), lineup(2, 2)]}
    )
    main(["fetch-missing", *options])
    scores = LeagueTables.open(spark, landing_dir).scores
    assert bag(scores.select("week", "points")) == bag(
        [(1, 10.5), (1, 9), (2, 1), (2, 2)]
    )
    with pytest.raises(SystemExit, match="already holds a fetch"):
        main(["fetch", *options, "--league", "1"])


def test_fetch_ingests_past_season_playoffs(spark, answer, tmp_path):
    settings = {"playoff_week_start": 2, "playoff_teams": 2}
    past_season_responses = {
        "league/1": {"season": "2023", "status": "complete", "settings": settings},
        "league/1/winners_bracket": [{"r": 1, "m": 1, "t1": 1, "t2": 2}],
        "league/1/losers_bracket": None,
        "league/1/matchups/2": [lineup(1, 1), lineup(2, 2)],
    }
    landing_dir = str(tmp_path / "landing")
    main(
        [
            "fetch",
            answer(RESPONSES | past_season_responses),
            landing_dir,
            "--pause",
            "0",
            "--league",
            "1",
        ]
    )
    tables = LeagueTables.open(spark, landing_dir)
    assert bag(tables.feeds["playoff_settings"]) == bag([("1", 2)])
    placements = tables.placements.select(
        "placement", "roster_id", "seed", "decided_by"
    )
    assert bag(placements) == bag([(1, 2, 2, "games"), (2, 1, 1, "games")])


def test_job_fails_when_retries_are_exhausted(answer):
    with pytest.raises(PythonException, match="URLError"):
        Api(answer({}), pause=0).fetch("leagues", make_df([("1",)], "league_id string"))


def test_interrupted_fetch_resumes_without_refetching(spark, answer, tmp_path):
    matchup_responses = {
        path: body for path, body in RESPONSES.items() if "matchups" in path
    }
    other_responses = {
        path: body for path, body in RESPONSES.items() if path not in matchup_responses
    }
    command = [
        "fetch",
        answer(other_responses),
        str(tmp_path / "landing"),
        "--pause",
        "0",
        "--league",
        "1",
    ]
    with pytest.raises(PythonException):
        main(command)
    answer({**matchup_responses, **dict.fromkeys(other_responses, "not a record")})
    main(command)
    tables = LeagueTables.open(spark, str(tmp_path / "landing"))
    assert tables.settings.count() == 1
    assert bag(tables.scores.select("week", "points")) == bag([(1, 10.5), (1, 9)])


@pytest.mark.parametrize("statuses, body", [([404], None), ([503, 429, 200], "[]")])
def test_retries_http_errors_except_404(monkeypatch, statuses, body):
    pending_statuses = list(statuses)

    def fake_urlopen(url, timeout):
        if (status := pending_statuses.pop(0)) != 200:
            raise HTTPError(url, status, "", None, None)
        return io.BytesIO(b"[]")

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert Api("{path}", pause=0).caller()("league/1") == body
    assert not pending_statuses


def test_fetch_rejects_externally_populated_landing_directory(answer, tmp_path):
    url = answer({**RESPONSES, "season_state/saved": RESPONSES["state/nfl"]})
    with pytest.raises(SystemExit, match="no finished fetch"):
        main(["fetch", url, str(tmp_path / "host"), "--pause", "0", "--league", "1"])
