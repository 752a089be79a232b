"""Landing files must round-trip exactly. All file contents here are synthetic."""

import json
import os
from datetime import UTC, datetime
from itertools import product

import pytest

from rosterlake import Feeds, LeagueTables
from rosterlake.functions.text import blank_cells_to_null
from rosterlake.operators import players
from rosterlake.sources import landing
from rosterlake.sources.schemas import PRIZE_SHEETS, SCHEMAS
from tests.helpers import bag, make_df

LEAGUE = "900000000000000001"


def collect_sorted_reprs(df):
    return sorted(map(repr, df.toArrow().to_pylist()))


def save(base_dir, path, document, at=None, indent=None):
    file = base_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(
        document if isinstance(document, str) else json.dumps(document, indent=indent)
    )
    if at:
        os.utime(file, (at, at))


@pytest.mark.parametrize("name", SCHEMAS)
def test_every_input_round_trips(spark, awkward, tmp_path, name):
    df = awkward.feeds[name]
    if name in PRIZE_SHEETS:
        landing.write_sheet(df, str(tmp_path / name))
        df = blank_cells_to_null(df)
    else:
        landing.write_feed(df, str(tmp_path / name))
    assert collect_sorted_reprs(
        Feeds.open(spark, str(tmp_path))[name]
    ) == collect_sorted_reprs(df)


def test_timestamps_round_trip_when_utc_offset_includes_seconds(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    docs = make_df(
        [("7", datetime(1899, 12, 30, tzinfo=UTC), "{}")], SCHEMAS["player_docs"]
    )
    landing.write_feed(docs, str(tmp_path / "player_docs"))
    assert collect_sorted_reprs(
        Feeds.open(spark, str(tmp_path))["player_docs"]
    ) == collect_sorted_reprs(docs)


@pytest.mark.parametrize("indent", [None, 2])
def test_saved_responses_derive_league_week_and_timestamp_from_file_metadata(
    spark, tmp_path, indent
):
    def write_response(path, document, at=None):
        save(tmp_path, path.format(f"league_id={LEAGUE}"), document, at, indent)

    def make_lineups(points):
        return [
            {
                "roster_id": 1,
                "starters": ["7"],
                "players_points": {"7": points},
                "extra": {},
            }
        ]

    settings = {"playoff_week_start": 4}
    write_response(
        "leagues/{}/0.json",
        {"season": "2023", "status": "complete", "settings": settings},
    )
    write_response("season_state/0.json", {"season": "2024", "week": 2})
    write_response("league_users/{}/0.json", [{"user_id": "u1", "display_name": "ash"}])
    write_response("rosters/{}/0.json", [{"roster_id": 1, "owner_id": "u1"}])
    write_response("matchups/{}/week=1/corrected.json", make_lineups(2.25), at=2000)
    write_response("matchups/{}/week=1/first.json", make_lineups(1.5), at=1000)
    write_response("matchups/{}/week=2/0.json", [])
    save(tmp_path, "matchups/league_id=2/week=1/0.json", "not JSON, and never opened")

    feeds = Feeds.open(spark, str(tmp_path), multiline=bool(indent)).for_leagues(
        [LEAGUE]
    )
    assert bag(LeagueTables(feeds).results) == bag(
        [(LEAGUE, 1, "u1", "ash", 1, None, "7", 2.25, True, 2023)]
    )


def test_rejects_malformed_feeds_and_reordered_sheet_columns(spark, tmp_path):
    save(tmp_path, "rosters/0.json", '{"league_id": "A", "roster_id": 1')
    save(
        tmp_path,
        "payouts/0.csv",
        "placement,scenario_2,scenario_1,scenario_3\n1,1,2,3\n",
    )
    for name in ("rosters", "payouts"):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            Feeds.open(spark, str(tmp_path))[name].collect()


def test_reads_spreadsheet_csv_export_with_bom_and_crlf(spark, tmp_path):
    csv_text = (
        "\ufeffPlacement,scenario_1,scenario_2,scenario_3\r\n1,10.5,NA,\r\nTotal,1,2,3"
    )
    save(tmp_path, "payouts/0.csv", csv_text)
    assert bag(Feeds.open(spark, str(tmp_path))["payouts"]) == bag(
        [("1", 10.5, None, None), ("Total", 1, 2, 3)]
    )


def test_parses_catalog_snapshot_into_entries_with_selected_columns(spark, tmp_path):
    save(
        tmp_path,
        "old.json",
        {"1": {"player_id": "1"}, "2": {"player_id": "2"}},
        at=1000,
    )
    latest_snapshot = {
        "1": {"player_id": "1", "weight": "210", "tags": ["a"]},
        "3": None,
    }
    save(tmp_path, "new.json", latest_snapshot, at=2000, indent=2)
    docs = landing.read_catalog_snapshots(spark, str(tmp_path))
    entries = players.parse_entries(players.get_latest_snapshot(docs))
    (player,) = players.players_table(
        entries, {"weight": "int", "tags": "int"}
    ).collect()
    assert (player.player_id, player.weight, player.tags) == ("1", 210, None)
    assert player.attributes["tags"] == '["a"]'
    invalid_df = players.filter_invalid_entries(entries).select("player_key", "problem")
    assert bag(invalid_df) == bag([("3", "no_document")])


@pytest.mark.parametrize("name", ["podium", "league_users"])
def test_special_characters_round_trip(spark, tmp_path, name):
    special_tokens = [*"\",\\\r\n\t #'", "NA", "\0", "\ufeff", "\u2028", "🌲"]
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(special_tokens, repeat=size)
    ]
    columns = ("season", "username", "league_id", "user_id", "display_name")
    df = make_df(
        [dict.fromkeys(columns, text) for text in texts if text != "NA"], SCHEMAS[name]
    )
    write = landing.write_sheet if name in PRIZE_SHEETS else landing.write_feed
    write(df, str(tmp_path / name))
    assert bag(Feeds.open(spark, str(tmp_path))[name]) == bag(df)


def test_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    ingested_rows = []
    for roster_id, epoch_days in enumerate([20_000, 20_001, 19_000]):
        save(
            tmp_path,
            f"rosters/{roster_id}.json",
            {"roster_id": roster_id},
            at=epoch_days * 86_400,
        )
        stream = landing.stream_feed(
            spark, str(tmp_path / "rosters"), "rosters"
        ).writeStream
        stream = stream.foreachBatch(
            lambda batch_df, _: ingested_rows.extend(batch_df.collect())
        )
        checkpoint_dir = str(tmp_path / "progress")
        stream.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        ).awaitTermination()
    assert [row.roster_id for row in ingested_rows] == [0, 1, 2]


def test_reads_single_file_inputs(spark, tmp_path):
    save(
        tmp_path, "payouts.csv", "Placement,scenario_1,scenario_2,scenario_3\n1,3,2,NA"
    )
    save(tmp_path, "season_state.json", {"season": "2024", "week": 3})
    feeds = Feeds.open(spark, str(tmp_path))
    assert feeds["payouts"].collect() == [("1", 3, 2, None)]
    assert feeds["season_state"].collect() == [("2024", 3)]
