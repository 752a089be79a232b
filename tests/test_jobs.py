"""Loads and repairs must produce the same warehouse state as one uninterrupted full load."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from rosterlake.jobs import catalog, prize_sheets, quarantine, repairs
from rosterlake.jobs.ledger import LINEUP_LEDGER
from rosterlake.operators import players
from rosterlake.operators.keys import TEAM_WEEK_KEY, TRANSACTION_KEY
from rosterlake.sources import landing
from rosterlake.sources.schemas import PRIZE_SHEETS
from tests.awkward import START_TIME
from tests.helpers import assert_matches_relation, bag, make_df

RELATIONS = {
    "users": "users_table",
    "matchup": "matchup_table",
    "results": "results_table",
    "trades_transactions": "trade_table",
    "free_agent_transactions": "free_agent_table",
}


def assert_fully_loaded(warehouse, data_dir, table_names=RELATIONS):
    for name in table_names:
        assert_matches_relation(warehouse.read(name), RELATIONS[name], data_dir)


def get_table_versions(warehouse):
    return {name: warehouse.version(name) for name in warehouse.tables()}


def test_ledger_handles_duplicates_null_timestamps_and_null_keys(warehouse):
    ddl = "season int, league_id string, week int, roster_id int, fetched_at int"

    def ingest_fetches(*fetches):
        df = make_df(
            [(2024, league, 1, 1, fetched_at) for league, fetched_at in fetches], ddl
        )
        with LINEUP_LEDGER.admit(df, warehouse) as accepted_df:
            return bag(accepted_df.select("league_id", "fetched_at"))

    initial_fetches = [("a", 2), ("b", 2), ("c", None), (None, 2)]
    assert ingest_fetches(*initial_fetches, *initial_fetches) == bag(initial_fetches)
    assert not ingest_fetches()
    new_fetches = [("a", 3), ("c", 1), ("d", 1), (None, 1)]
    assert ingest_fetches(*new_fetches, ("a", 1), ("b", 2)) == bag(new_fetches)
    entries = warehouse.read(LINEUP_LEDGER.table).select("league_id", "fetched_at")
    assert bag(entries) == bag([*new_fetches, ("b", 2), (None, 2)])


def test_repair_removes_duplicates_and_counts_conflicts(awkward, warehouse):
    warehouse.append("results", awkward.results, ["season"])
    original_df = warehouse.read("results")
    league_counts = original_df.groupBy("league_id").count().collect()
    warehouse.append("results", original_df)
    warehouse.append(
        "results", original_df.withColumn("is_starter", ~col("is_starter"))
    )
    for copies in (3, 2):
        expected = [
            (league, copies * count, 2 * count, count)
            for league, count in league_counts
        ]
        assert bag(repairs.repair_results(warehouse)) == bag(expected)
    assert warehouse.tables() == ["results"]


@pytest.mark.parametrize("least", [0, 1000])
def test_repair_distinguishes_edge_case_weeks_and_treats_nulls_as_equal(
    warehouse, monkeypatch, least
):
    monkeypatch.setattr(repairs, "_LEAST_ROWS_PER_SPOT", least)
    weeks = [None, -(2**31), -18, -1, 0, 1, 17, 18, 19, 36, 2**31 - 1]
    unique_rows = [("once", week, 1, "p", 1) for week in weeks]
    conflicting_rows = [
        ("clashing", week, None, None, points)
        for week in weeks
        for points in (None, 1, 2)
    ]
    rows = [*unique_rows, *conflicting_rows, (None, 1, 1, "p", 1)]
    ddl = "league_id string, week int, roster_id int, player_id string, points int"
    warehouse.append("results", make_df(rows * 2, ddl))
    expected = [("once", 22, 11, 0), ("clashing", 66, 33, 11)]
    assert bag(repairs.repair_results(warehouse)) == bag(expected)
    assert bag(warehouse.read("results")) == bag(rows)
    warehouse.replace("results", make_df([], ddl))
    assert repairs.repair_results(warehouse).isEmpty()


@pytest.mark.parametrize(
    "job, feed, name, key",
    [
        (quarantine.quarantine_matchups, "matchups", "matchups", TEAM_WEEK_KEY),
        (
            quarantine.quarantine_transactions,
            "league_transactions",
            "transactions",
            TRANSACTION_KEY,
        ),
    ],
)
def test_every_record_is_either_accepted_or_quarantined(
    awkward, warehouse, job, feed, name, key
):
    job(awkward.feeds, warehouse)
    source_df = awkward.feeds[feed]
    accepted_df, quarantined_df = (
        warehouse.read(f"{name}_{suffix}") for suffix in ("accepted", "quarantine")
    )
    assert set(quarantined_df.columns) == {*source_df.columns, "reasons"}
    assert bag(accepted_df.select(key)) + bag(quarantined_df.select(key)) == bag(
        source_df.select(key).distinct()
    )


def test_catalog_load_overwrites_previous_load_and_quarantines_invalid_docs(
    awkward, awkward_dir, warehouse
):
    docs = awkward.feeds["player_docs"]
    for batch_df in (docs.filter(col("fetched_at") == START_TIME), docs):
        catalog.load_catalog(batch_df, warehouse)
    players_df = warehouse.read(catalog.PLAYERS_TABLE)
    assert_matches_relation(players_df.drop("attributes"), "players_table", awkward_dir)
    valid_ids = {row.player_id for row in players_df.collect()}
    invalid_rows = [
        row
        for row in players.get_latest_snapshot(docs).collect()
        if row[0] not in valid_ids
    ]
    assert bag(warehouse.read(catalog.QUARANTINE_TABLE).drop("problem")) == bag(
        invalid_rows
    )
    preview = catalog.preview_players(players_df, 3).collect()
    assert [row.player_id for row in preview] == sorted(valid_ids)[:3]


def test_infers_typed_columns_for_extra_attributes(awkward, warehouse):
    docs = awkward.feeds["player_docs"]
    column_types = players.infer_extra_columns(docs)
    assert column_types == {
        **dict.fromkeys(["digits", "gone", "quoted"], "string"),
        **{"active": "boolean", "share": "double", "whole": "bigint"},
    }
    catalog.load_catalog(docs, warehouse, column_types)
    assert {
        player.whole for player in warehouse.read(catalog.PLAYERS_TABLE).collect()
    } == {2, None}
    with pytest.raises(ValueError, match="by hand"):
        players.infer_extra_columns(docs, most=3)


def test_history_merge_is_independent_of_batching_and_replays(
    awkward, awkward_dir, warehouse
):
    docs = awkward.feeds["player_docs"]
    for day in (-1, 0, 0, 2, 3, 1):
        batch_df = docs.filter(col("fetched_at") <= START_TIME + timedelta(days=day))
        catalog.merge_history(batch_df, warehouse)
    assert warehouse.version(catalog.HISTORY_TABLE) == 4
    assert_matches_relation(
        warehouse.read(catalog.HISTORY_TABLE), "attribute_periods", awkward_dir
    )


def test_prize_sheet_load_overwrites_previous_load(awkward, warehouse, tmp_path):
    for sheet in PRIZE_SHEETS:
        landing.write_sheet(awkward.feeds[sheet], str(tmp_path / sheet))
    for _ in range(2):
        prize_sheets.load_prize_sheets(str(tmp_path), warehouse)
    counts = (
        prize_sheets.summarize_prize_sheets(warehouse).groupBy("sheet").sum("row_count")
    )
    assert bag(counts) == bag(
        (sheet, awkward.feeds[sheet].count()) for sheet in PRIZE_SHEETS
    )
