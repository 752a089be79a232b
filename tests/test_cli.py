"""End-to-end CLI tests, from landing files to reports."""

import pytest

from rosterlake import Feeds, Warehouse
from rosterlake.cli import main
from rosterlake.plans.catalog import OptionError, discover_queries, parse_query_options
from rosterlake.sources import landing
from rosterlake.sources.schemas import PRIZE_SHEETS, SCHEMAS
from tests.helpers import assert_matches_relation, bag, query_relation


@pytest.fixture(scope="module")
def landed(spark, awkward_dir, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    feeds = Feeds.open(spark, awkward_dir)
    for name in SCHEMAS:
        write = landing.write_sheet if name in PRIZE_SHEETS else landing.write_feed
        write(feeds[name], str(landing_dir / name))
    return str(landing_dir)


@pytest.fixture(scope="module")
def loaded(landed, tmp_path_factory) -> str:
    warehouse_root = str(tmp_path_factory.mktemp("warehouse"))
    for command in ("load", "load-players", "load-sheets"):
        main([command, landed, warehouse_root])
    return warehouse_root


@pytest.fixture
def output_of(spark, tmp_path):
    def run_command(*args):
        main([*args, "--output", str(tmp_path / "out")])
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


def test_report_options_are_passed_to_prize_rules(landed, output_of):
    buy_ins = output_of("report", "buy_ins", landed, "--set", "buy_in=12.5").collect()
    assert buy_ins and all(row.total_buy_in == 12.5 * row.seasons for row in buy_ins)
    with pytest.raises(SystemExit, match="no parameter stake"):
        main(["report", "buy_ins", landed, "--set", "stake=1"])


@pytest.mark.parametrize(
    "report, key, text, value",
    [
        ("profit_weekly_bonus", "require_weekly_win", "false", False),
        ("weekly_value_by_placement", "seasons", "4", 4),
        ("weekly_wins", "scope", "season", "season"),
    ],
)
def test_options_are_parsed_as_declared_types(report, key, text, value):
    query = discover_queries()[report]
    assert parse_query_options(query, {key: text})[key] == value
    with pytest.raises(OptionError, match=key):
        parse_query_options(query, {key: "several"})


def test_error_messages_identify_missing_inputs(loaded):
    with pytest.raises(SystemExit, match="neither leagues.parquet nor leagues/"):
        main(["report", "league_lineage", loaded])
    with pytest.raises(SystemExit, match="there is no table nothing"):
        main(["drop", loaded, "nothing"])


def test_sql_command_binds_named_parameter(loaded, capsys):
    query = "SELECT min(season) FROM users WHERE season > :after"
    main(["sql", loaded, query, "--param", "after=2023"])
    assert "2024" in capsys.readouterr().out


def test_maintenance_commands_preserve_up_to_date_tables(
    spark, landed, loaded, awkward_dir
):
    league_id = query_relation("matchup_table", awkward_dir)[0]["league_id"]
    main(["reload", landed, loaded, "--league", league_id])
    main(["load-weeks", landed, loaded])
    main(["apply-corrections", landed, loaded])
    main(["dedupe", loaded, "users"])
    main(["compact", loaded, "matchup"])
    main(["drop", loaded, "players_quarantine"])
    warehouse = Warehouse(spark, loaded)
    assert_matches_relation(warehouse.read("matchup"), "matchup_table", awkward_dir)
    assert_matches_relation(warehouse.read("users"), "users_table", awkward_dir)
    assert "players_quarantine" not in warehouse.tables()


def test_audit_detects_and_repairs_duplicate_rows(
    spark, landed, loaded, output_of, awkward_dir
):
    warehouse = Warehouse(spark, loaded)
    warehouse.append("users", warehouse.read("users").filter("season = 2019"))
    findings_df = output_of("audit", landed, loaded, "--repair").select(
        "table_name", "issue"
    )
    assert bag(findings_df) == bag([("users", "repeated")])
    assert_matches_relation(warehouse.read("users"), "users_table", awkward_dir)


def test_stream_processes_available_data_and_stops(landed, warehouse, awkward_dir):
    main(["stream", "results", landed, warehouse.root])
    assert_matches_relation(warehouse.read("results"), "results_table", awkward_dir)


def test_exports_players_to_database(
    loaded, output_of, database_settings, configure, awkward_dir
):
    configure(database_settings)
    main(["database-export", loaded, "--table", "players"])
    row_count = output_of("database-sql", "SELECT COUNT(*) n FROM players").first()[0]
    assert row_count == len(query_relation("players_table", awkward_dir))
    main(["database-drop", "players"])
