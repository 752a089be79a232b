"""Load, maintain and query a fantasy-league warehouse from the command line."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import timedelta
from decimal import Decimal
from functools import partial
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from rosterlake.jobs import (
    archive,
    catalog,
    export,
    league_load,
    migration,
    prize_sheets,
    repairs,
)
from rosterlake.jobs import fetch as fetch_jobs
from rosterlake.jobs.audit import audit_load
from rosterlake.jobs.storage import build_storage_report
from rosterlake.league import LeagueTables, StoredTables
from rosterlake.operators.payouts import PrizeRules
from rosterlake.operators.players import infer_extra_columns
from rosterlake.operators.playoffs import POT_SHARE_PERCENTAGES
from rosterlake.plans.catalog import OptionError, discover_queries, parse_query_options
from rosterlake.session import build_session, materialize
from rosterlake.sources import landing
from rosterlake.sources.api import Api
from rosterlake.sources.database import Database
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.warehouse import MissingTableError, Warehouse
from rosterlake.streaming import activity, ingest, scores, trade_points
from rosterlake.streaming.runner import Cadence

ParsedArgs = argparse.Namespace

# Stream name -> (start function, source feeds, static league table used for lookups).
STREAMS = {
    "results": (ingest.ingest_results, ["matchups"], "teams"),
    "transactions": (ingest.ingest_transactions, ["league_transactions"], "horizon"),
    "scoreboard": (scores.maintain_scoreboard, ["matchups"], None),
    "weekly-prizes": (scores.maintain_weekly_prizes, ["matchups"], "teams"),
    "trending-adds": (activity.maintain_trending_adds, ["league_transactions"], None),
    "move-sessions": (activity.maintain_move_sessions, ["league_transactions"], None),
    "trade-points": (
        trade_points.maintain_trade_points,
        ["matchups", "league_transactions"],
        None,
    ),
}


def fetch(spark: SparkSession, args: ParsedArgs) -> None:
    """Fetch leagues from the host's API into a new landing folder."""
    fetch_jobs.fetch_leagues(
        _build_api(args), _get_selected_leagues(spark, args), args.landing
    )


def fetch_missing(spark: SparkSession, args: ParsedArgs) -> None:
    """Backfill the weeks missing from a landing folder."""
    fetch_jobs.fetch_missing_weeks(spark, _build_api(args), args.landing)


def fetch_players(spark: SparkSession, args: ParsedArgs) -> None:
    """Fetch a snapshot of the player catalog."""
    fetch_jobs.fetch_catalog(spark, _build_api(args), args.landing)


def load(spark: SparkSession, args: ParsedArgs) -> None:
    """Append landed leagues to the five league tables."""
    warehouse = Warehouse(spark, args.warehouse)
    league_load.load_leagues(
        args.landing, warehouse, args.league, args.load_id, args.multiline
    )


def reload(spark: SparkSession, args: ParsedArgs) -> None:
    """Replace the stored rows of the given leagues, defaulting to recently fetched leagues."""
    tables = _open_landing_tables(spark, args)
    if args.league or args.league_file:
        leagues = _get_selected_leagues(spark, args)
    else:
        lookback = timedelta(days=args.lookback_days)
        leagues = league_load.recently_fetched_leagues(
            tables.feeds["matchups"], lookback
        )
    league_load.reload_leagues(tables, Warehouse(spark, args.warehouse), leagues)


def load_weeks(spark: SparkSession, args: ParsedArgs) -> None:
    """Append the newly finished weeks to the four weekly tables."""
    tables = _open_landing_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    for name in league_load.WEEKLY_TABLES:
        league_load.append_new_weeks(
            tables, warehouse, name, first_season=args.first_season
        )


def archive_transactions(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Archive landed transactions with their full payloads, and count fields not in the schema."""
    warehouse = Warehouse(spark, args.warehouse)
    archive.archive_transactions(args.landing, warehouse, args.multiline)
    fields = archive.extract_undeclared_fields(warehouse.read(archive.ARCHIVE_TABLE))
    return fields.groupBy("field").count().orderBy("field")


def apply_corrections(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Merge newer line-ups into the stored results and games, and show what changed."""
    corrections = _open_landing_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    changes = repairs.upsert_results(corrections, warehouse)
    repairs.rebuild_games(warehouse, corrections.feeds["matchups"])
    return changes


def audit(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """List the leagues whose stored rows do not reconcile with the landed feeds."""
    tables = _open_landing_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    findings = materialize(audit_load(tables, warehouse))
    if args.repair and not findings.isEmpty():
        league_load.reload_leagues(tables, warehouse, findings)
    return findings.orderBy("table_name", "league_id")


def load_players(spark: SparkSession, args: ParsedArgs) -> None:
    """Overwrite the players table with the latest catalog snapshot, and update its history."""
    if args.whole_files:
        docs = landing.read_catalog_snapshots(spark, f"{args.landing}/player_docs")
    else:
        docs = _open_landing_tables(spark, args).feeds["player_docs"]
    warehouse = Warehouse(spark, args.warehouse)
    inferred_columns = infer_extra_columns(docs) if args.all_columns else {}
    catalog.load_catalog(docs, warehouse, {**inferred_columns, **dict(args.column)})
    catalog.merge_history(docs, warehouse)


def load_sheets(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Overwrite the three prize tables with the landed CSV sheets."""
    warehouse = Warehouse(spark, args.warehouse)
    prize_sheets.load_prize_sheets(args.landing, warehouse)
    return prize_sheets.summarize_prize_sheets(warehouse).orderBy("sheet", "year")


def derive_sheets(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Derive the podium and standings from games, and store them alongside the manual sheets."""
    tables = _open_landing_tables(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    prize_sheets.derive_prize_sheets(tables, warehouse, args.buy_in, args.shares)
    return warehouse.read(prize_sheets.DERIVED_PODIUM_TABLE).orderBy(
        "season", "placement"
    )


def stream(spark: SparkSession, args: ParsedArgs) -> None:
    """Update a table as feed files arrive. League and roster changes require a restart."""
    start_query, source_feeds, lookup_table = STREAMS[args.name]
    inputs = [
        landing.stream_feed(
            spark, f"{args.landing}/{feed}", feed, "json", args.files_per_batch
        )
        for feed in source_feeds
    ]
    if lookup_table:
        inputs.append(
            materialize(
                getattr(LeagueTables(Feeds.open(spark, args.landing)), lookup_table)
            )
        )
    warehouse = Warehouse(spark, args.warehouse)
    cadence = Cadence(args.interval)
    start_query(*inputs, warehouse=warehouse, cadence=cadence).awaitTermination()


def report(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run a predefined query over raw feeds or a warehouse."""
    query = discover_queries()[args.name]
    return query(spark, args.data, **parse_query_options(query, dict(args.set)))


def sql(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run SQL over the stored tables."""
    return Warehouse(spark, args.warehouse).sql(args.text, dict(args.param))


def totals(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Show row counts and control totals of the five league tables."""
    season_totals = league_load.totals_by_season(Warehouse(spark, args.warehouse).read)
    return season_totals.orderBy("table_name", "season")


def dedupe(spark: SparkSession, args: ParsedArgs) -> None:
    """Remove exact duplicate rows from a stored table."""
    repairs.remove_duplicates(Warehouse(spark, args.warehouse), args.table)


def compact(spark: SparkSession, args: ParsedArgs) -> None:
    """Compact the files written by a table's appends and merges."""
    Warehouse(spark, args.warehouse).compact(args.table)


def storage(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """List a table's unused folders, and show its live and retained row counts."""
    warehouse = Warehouse(spark, args.warehouse)
    retention = timedelta(days=args.retention_days)
    print(*warehouse.unused_folders(args.table, retention), sep="\n")
    return build_storage_report(warehouse, [args.table])


def drop(spark: SparkSession, args: ParsedArgs) -> None:
    """Drop a table from the warehouse."""
    Warehouse(spark, args.warehouse).drop(args.table)


def database_export(spark: SparkSession, args: ParsedArgs) -> None:
    """Export stored tables to the database configured by spark.rosterlake.jdbc.*."""
    tables = StoredTables(Warehouse(spark, args.warehouse))
    table_names = args.table
    database = Database.from_settings(spark)
    export.export_tables(
        tables, database, args.mode, table_names or league_load.LEAGUE_TABLES
    )


def database_import(spark: SparkSession, args: ParsedArgs) -> None:
    """Overwrite stored tables from the JDBC database, regardless of source column types."""
    database = Database.from_settings(spark)
    warehouse = Warehouse(spark, args.warehouse)
    migration.import_tables(
        database, warehouse, args.table or league_load.LEAGUE_TABLES
    )
    if args.players:
        migration.import_players(database, warehouse, args.players)


def database_sql(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    """Run a SELECT in the JDBC database."""
    return Database.from_settings(spark).query(args.text)


def database_drop(spark: SparkSession, args: ParsedArgs) -> None:
    """Drop a table from the JDBC database."""
    Database.from_settings(spark).drop(args.table)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )
    for add_commands in (_add_fetching, _add_loading, _add_querying, _add_upkeep):
        add_commands(command)
    return parser


def _add_command(commands: Any, run: Callable, *positionals: str) -> ArgumentParser:
    """Register `run` as a subcommand, with output options if it returns a DataFrame."""
    name = run.__name__.replace("_", "-")
    formatter = argparse.RawDescriptionHelpFormatter
    parser = commands.add_parser(
        name, help=run.__doc__, description=run.__doc__, formatter_class=formatter
    )
    parser.set_defaults(run=run)
    for positional in positionals:
        parser.add_argument(positional)
    _add_key_value_option(parser, "--conf", "a Spark setting")
    if get_type_hints(run)["return"] is DataFrame:
        parser.add_argument("--output", help="a new folder to write all rows to")
        parser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many to show otherwise"
        )
    return parser


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_league_options(parser: ArgumentParser, required: bool) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--league", action="append", help="a league id; may be repeated")
    group.add_argument(
        "--league-file", help="a file or folder with one league id per line"
    )


def _add_fetching(command: Callable[..., ArgumentParser]) -> None:
    for run in (fetch, fetch_missing, fetch_players):
        parser = command(run, "url", "landing")
        parser.add_argument("--sport", default=Api.sport)
        parser.add_argument("--connections", type=int, default=Api.connections)
        parser.add_argument(
            "--pause", type=float, default=Api.pause, help="seconds before each call"
        )
        if run is fetch:
            _add_league_options(parser, required=True)


def _add_loading(command: Callable[..., ArgumentParser]) -> None:
    def add_load_command(run: Callable) -> ArgumentParser:
        parser = command(run, "landing", "warehouse")
        parser.add_argument(
            "--multiline", action="store_true", help="the JSON files are indented"
        )
        return parser

    parser = add_load_command(load)
    parser.add_argument(
        "--league", action="append", help="only this league; may be repeated"
    )
    parser.add_argument(
        "--load-id", help="a rerun under the same id writes only what is missing"
    )
    parser = add_load_command(reload)
    _add_league_options(parser, required=False)
    parser.add_argument("--lookback-days", type=float, default=28)
    add_load_command(load_weeks).add_argument(
        "--first-season", type=int, help="skip earlier seasons"
    )
    add_load_command(archive_transactions)
    add_load_command(apply_corrections)
    add_load_command(audit).add_argument(
        "--repair", action="store_true", help="also reload those leagues"
    )
    parser = add_load_command(load_players)
    parser.add_argument(
        "--whole-files", action="store_true", help="each file is a whole catalog"
    )
    parser.add_argument(
        "--all-columns", action="store_true", help="store each attribute as a column"
    )
    _add_key_value_option(
        parser, "--column", "an attribute to store as a column, and its SQL type"
    )
    command(load_sheets, "landing", "warehouse")
    parser = add_load_command(derive_sheets)
    parser.add_argument("--buy-in", type=Decimal, default=PrizeRules.buy_in)
    parser.add_argument(
        "--shares",
        type=int,
        nargs=3,
        default=POT_SHARE_PERCENTAGES,
        help="percent of the pot",
    )

    parser = command(stream)
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument("landing")
    parser.add_argument("warehouse")
    parser.add_argument(
        "--interval", help='such as "1 minute"; without it, stop when caught up'
    )
    parser.add_argument("--files-per-batch", type=int)


def _add_querying(command: Callable[..., ArgumentParser]) -> None:
    parser = command(report)
    queries = discover_queries()
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument("data")
    _add_key_value_option(
        parser, "--set", "a parameter of the query, such as buy_in=40"
    )
    parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in sorted(queries.items())
    )
    _add_key_value_option(
        command(sql, "warehouse", "text"), "--param", "a value for :KEY"
    )
    command(totals, "warehouse")


def _add_upkeep(command: Callable[..., ArgumentParser]) -> None:
    for run in (dedupe, compact, drop):
        command(run, "warehouse", "table")
    command(storage, "warehouse", "table").add_argument(
        "--retention-days", type=float, default=7
    )
    parser = command(database_export, "warehouse")
    parser.add_argument("--mode", default="replace", choices=["replace", "append"])
    parser.add_argument(
        "--table", action="append", help="only this table; may be repeated"
    )
    parser = command(database_import, "warehouse")
    parser.add_argument("--table", action="append", choices=league_load.LEAGUE_TABLES)
    parser.add_argument(
        "--players", help="also take the player catalog from this table"
    )
    command(database_sql, "text")
    command(database_drop, "table")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or write the DataFrame it returns, if any."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(build_session(settings=dict(args.conf)), args)
    except (FileExistsError, FileNotFoundError, MissingTableError, OptionError) as exc:
        raise SystemExit(f"rosterlake: {exc}") from None
    if result is None:
        return
    if args.output is None:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        landing.write_sheet(result, args.output)
    else:
        result.write.save(args.output, args.format)


def _build_api(args: ParsedArgs) -> Api:
    return Api(args.url, args.sport, args.connections, args.pause)


def _get_selected_leagues(spark: SparkSession, args: ParsedArgs) -> DataFrame:
    if args.league_file:
        return spark.read.csv(args.league_file, "league_id string")
    return spark.createDataFrame(
        [(league,) for league in args.league], "league_id string"
    )


def _open_landing_tables(spark: SparkSession, args: ParsedArgs) -> LeagueTables:
    return LeagueTables(Feeds.open(spark, args.landing, args.multiline))


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
