"""Tests for the sorts, shuffles and intermediate writes performed by the large jobs."""

import gzip
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import broadcast, lit, timestamp_add, timestamp_seconds

from rosterlake import LeagueTables
from rosterlake.jobs import audit, repairs
from rosterlake.jobs.ledger import LINEUP_LEDGER
from rosterlake.operators import drafts, joins, player_usage, transactions
from rosterlake.operators.fetches import earliest_fetch
from rosterlake.operators.joins import apply_bloom_filter
from rosterlake.operators.keys import TEAM_WEEK_KEY, PLAYER_WEEK_KEY
from rosterlake.operators.lineups import (
    current_lineups,
    explode_player_points,
    first_lineups,
    with_owner,
)
from rosterlake.operators.packing import pack_players
from rosterlake.operators.similarity import similar_rosters
from rosterlake.plans import steps, tables
from rosterlake.session import materialize
from rosterlake.sources import landing
from rosterlake.sources.files import estimate_input_bytes
from tests.helpers import assert_matches_relation, bag, make_df
from tests.test_scale import get_final_plan


@pytest.fixture(autouse=True)
def whole_plans_without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def written(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during a test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_write_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_write_plan))
    return plans


def test_roster_comparison_needs_no_extra_shuffle_for_sorting(awkward, written):
    similar_rosters(awkward.lineups)
    assert "array_intersect" in written[-1].split("Exchange")[0]
    assert "rangepartitioning" not in written[-1]


def test_repair_sizes_partitions_by_row_count_before_aggregating(
    spark, warehouse, written, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    df = spark.range(num_tasks * 5).selectExpr(
        "'L' AS league_id", "1 AS week", "id AS roster_id", "'p' AS player_id"
    )
    warehouse.append("results", df.union(df))
    monkeypatch.setattr(repairs, "_ROWS_PER_TASK", 10)
    assert bag(repairs.repair_results(warehouse)) == {
        ("L", num_tasks * 10, num_tasks * 5, 0): 1
    }
    _, map_side_plan = written[-1].split("Exchange")
    assert (
        f", {num_tasks}), REPARTITION" in map_side_plan
        and "Aggregate" not in map_side_plan
    )


def test_repair_shuffles_with_player_id_first_and_preserves_column_order(
    awkward, warehouse, written
):
    warehouse.append("results", awkward.results, ["season"])
    original_df = warehouse.read("results")
    repairs.remove_duplicates(warehouse, "results")
    assert re.search(
        r"Project \[player_id#\d+, league_id#", written[-1].split("Exchange")[1]
    )
    assert warehouse.read("results").columns == original_df.columns
    assert bag(warehouse.read("results")) == bag(original_df)


def test_conflict_count_avoids_shuffling_weekly_rows(spark, warehouse):
    results = explode_player_points(make_season_lineups(spark, 20)).select(
        *PLAYER_WEEK_KEY, "points"
    )
    conflicting_df = results.filter("week = 3").withColumn("points", lit(None))
    warehouse.append("results", results.union(conflicting_df))
    report = repairs.repair_results(warehouse)
    assert bag(report) == {("L", 20 * 15 * 15, 20 * 15 * 15, 20 * 15): 1}
    counts = report.select("rows_after", "conflicts")
    plan_above_scan = re.split(
        r"FileScan parquet \[[^\]]*week#", get_final_plan(counts)
    )[0]
    assert "partial_count" in plan_above_scan.rpartition("Exchange")[2]
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*week#\d+,", plan_above_scan)


def test_conflict_count_skips_map_side_aggregation_for_first_week(spark, warehouse):
    results = explode_player_points(make_season_lineups(spark, 20).filter("week = 1"))
    warehouse.append("results", results.select(*PLAYER_WEEK_KEY, "points"))
    report = repairs.repair_results(warehouse)
    assert bag(report) == {("L", 20 * 15, 20 * 15, 0): 1}
    plan_above_scan = re.split(
        r"FileScan parquet \[[^\]]*week#", get_final_plan(report)
    )[0]
    assert "Aggregate" not in plan_above_scan.rpartition("Exchange")[2]


def assert_no_sort_before_team_shuffle(*plans: str) -> None:
    map_side_plans = [
        plan[: scan.start()].rpartition("Exchange")[2]
        for plan in plans
        for scan in re.finditer(r"FileScan parquet \[[^\]]*players_points#", plan)
    ]
    assert map_side_plans
    for map_side_plan in map_side_plans:
        assert re.match(
            r" hashpartitioning\(league_id#\d+, roster_id#\d+L, \d", map_side_plan
        )
        assert "Sort" not in map_side_plan


def test_earliest_fetches_are_selected_after_shuffle(awkward):
    fetches = awkward.feeds["matchups"]
    actual = first_lineups(fetches)
    expected = earliest_fetch(fetches, TEAM_WEEK_KEY)
    assert_no_sort_before_team_shuffle(get_final_plan(actual))
    assert sorted(map(str, actual.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize(("words", "at_most"), [(1, 5000), (1000, 60)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, at_most):
    keys = spark.range(0, 5000, 100)
    candidates = bag(apply_bloom_filter(spark.range(5000), keys, words))
    assert bag(keys) <= candidates and candidates.total() <= at_most


def test_lookup_filters_unmatched_rows_before_shuffle(spark, warehouse):
    warehouse.append("t", spark.range(100))
    warehouse.merge("t", spark.range(0), spark.range(5))
    matched_df = warehouse.look_up("t", make_df([(3,), (7,), (None,)], "id int"))
    assert (
        "BroadcastHashJoin"
        in get_final_plan(matched_df).split("FileScan")[0].rpartition("Exchange")[2]
    )
    assert bag(matched_df) == {(7,): 1}


@pytest.mark.parametrize("table", ["scores", "fetch_times"])
def test_owner_join_needs_no_extra_shuffle(awkward, table):
    assert (
        get_final_plan(getattr(awkward, table)).split("FileScan")[0].count("Exchange")
        == 1
    )


def test_drafts_are_repartitioned_without_sort_before_explode(awkward):
    plan = get_final_plan(
        drafts.explode_draft_games(awkward.feeds["schedule_candidates"])
    )
    reduce_side_plan, map_side_plan = plan.split("Exchange")
    assert "coalesced" not in reduce_side_plan and "Sort" not in map_side_plan


def test_results_from_earliest_fetches_shuffle_once(awkward):
    feeds = awkward.feeds.replacing(matchups=first_lineups(awkward.feeds["matchups"]))
    plan = get_final_plan(LeagueTables(feeds).results)
    assert_no_sort_before_team_shuffle(plan)
    assert plan.split("FileScan")[0].count("Exchange") == 1


def test_compressed_feeds_round_trip_as_json_lines(spark, awkward, tmp_path):
    source_df = awkward.feeds["matchups"]
    landing.write_feed(source_df, str(tmp_path), compressed=True)
    files = [gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.json.gz")]
    assert (
        len([json.loads(line) for file in files for line in file.splitlines()])
        == source_df.count()
    )
    loaded_df = landing.read_feed(spark, str(tmp_path), "matchups")
    assert sorted(map(str, loaded_df.collect())) == sorted(
        map(str, source_df.collect())
    )


def test_scoring_rollup_shuffles_by_user_id_once(awkward):
    plan = get_final_plan(
        player_usage.scoring_rollup(materialize(awkward.results), awkward.players)
    )
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", plan)) == 1


@pytest.fixture
def stream_of(spark, awkward, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})

    def make_stream(feed):
        landing.write_feed(awkward.feeds[feed], str(tmp_path / feed))
        return landing.stream_feed(spark, str(tmp_path / feed), feed)

    return make_stream


def test_audit_does_not_sort_lineups_before_shuffle(awkward, warehouse):
    issues = audit.audit_load(awkward, warehouse, ["results"])
    assert_no_sort_before_team_shuffle(get_final_plan(issues))


def test_batch_joins_owners_and_ledger_in_one_shuffle(awkward, warehouse, written):
    LINEUP_LEDGER.enter(awkward.fetch_times.filter("week = 1"), warehouse)
    fetches = with_owner(awkward.feeds["matchups"], awkward.teams)
    with LINEUP_LEDGER.admit(fetches, warehouse) as accepted_df:
        assert written[-1].split("FileScan")[0].count("Exchange") == 1
        expected = awkward.fetch_times.filter("week > 1")
        assert bag(accepted_df.select(expected.columns)) == bag(expected)


def test_batch_keys_are_computed_once_and_unpersisted(spark, awkward, warehouse):
    LINEUP_LEDGER.enter(awkward.fetch_times.filter("week = 1"), warehouse)
    fetches = materialize(awkward.fetch_times)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    with LINEUP_LEDGER.admit(fetches.mapInArrow(count_rows, fetches.schema), warehouse):
        # The input is read twice: once for the keys and once for the full rows.
        assert rows_read.value == 2 * fetches.count()
    assert set(spark._jsc.getPersistentRDDs()) == initial_rdd_ids


def test_ledger_upsert_marks_only_existing_keys_as_replaced(spark, awkward, warehouse):
    fetches = materialize(awkward.fetch_times)
    existing_df = fetches.filter("week = 1")
    LINEUP_LEDGER.enter(
        existing_df.withColumn("fetched_at", timestamp_seconds(lit(0))), warehouse
    )
    with LINEUP_LEDGER.admit(fetches, warehouse):
        pass
    replaced_keys = spark.read.parquet(f"{warehouse.root}/{LINEUP_LEDGER.table}/keys")
    assert bag(replaced_keys.select(TEAM_WEEK_KEY)) == bag(
        existing_df.select(TEAM_WEEK_KEY)
    )
    entries = warehouse.read(LINEUP_LEDGER.table)
    assert bag(entries) == bag(fetches.select(entries.columns))


def test_position_leaders_avoid_shuffling_weekly_rows():
    weekly_scores = [(1, 2), (1, 5), (15, -1), (16, 3), (17, 4), (17, None), (40, None)]
    results = make_df(
        [("L", "p", *score) for score in weekly_scores],
        "league_id string, player_id string, week int, points int",
    )
    players = make_df(
        [("p", "P", "QB")], "player_id string, player_name string, position string"
    )
    leaders = player_usage.position_leaders(materialize(results), players)
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*week#", get_final_plan(leaders)
    )
    assert bag(leaders) == {("L", "QB", 1, "p", "P", 11, 4): 1}


def test_starter_results_do_not_sort_before_shuffle(spark, awkward_dir):
    assert_no_sort_before_team_shuffle(
        get_final_plan(steps.starter_results(spark, awkward_dir))
    )


def test_results_do_not_sort_before_shuffle(awkward):
    assert_no_sort_before_team_shuffle(get_final_plan(awkward.results))


def test_player_ownership_avoids_shuffling_by_league_and_week():
    lineups = make_df(
        [(2024, "L", week, ["p"] * (week % 2), {"p": 0}) for week in (15, 16, 16, 33)],
        """season int, league_id string, week int,
        starters array<string>, players_points map<string, int>""",
    )
    ownership = player_usage.player_ownership(materialize(lineups))
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*week#[^)]*league_id",
        get_final_plan(ownership),
    )
    counts = ownership.select("week", "rostered_in", "started_in", "rostered_change")
    assert bag(counts) == bag([(15, 1, 1, 1), (16, 1, 0, 0), (33, 1, 1, 1)])


def test_roster_stints_reuse_lineup_partitioning(awkward):
    plan = get_final_plan(
        player_usage.roster_stints(awkward.lineups, awkward.transactions)
    )
    assert plan.split("FileScan")[0].partition("Window")[2].count("Exchange") == 1


def make_season_lineups(spark, num_teams: int):
    """Build 14 weeks of 15-player lineups per team, with scores spanning the packable range."""
    ids = "transform(sequence(1, 15), n -> string(pmod(hash(id DIV 14), 800) * 15 + n))"
    points = "CAST((pmod(hash(id, player), 65401) - 32700) / 100 AS decimal(10,2))"
    return spark.range(0, num_teams * 14, 1, 1).selectExpr(
        "'L' AS league_id",
        "id DIV 14 AS roster_id",
        "int(id % 14 + 1) AS week",
        f"slice({ids}, 3, 9) AS starters",
        f"map_from_arrays({ids}, transform({ids}, player -> {points})) AS players_points",
        "timestamp_seconds(id % 14) AS fetched_at",
    )


def get_last_shuffle_bytes(df) -> int:
    """Run the query and return the uncompressed size of the last shuffle on its first input path."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "ShuffleQueryStage":
        node = node.plan() if node.children().isEmpty() else node.children().head()
    return int(node.getRuntimeStatistics().sizeInBytes())


@pytest.mark.parametrize("choose", [current_lineups, first_lineups])
def test_packing_reduces_lineup_shuffle_size_by_more_than_half(spark, choose):
    fetches = make_season_lineups(spark, 500)
    assert (
        get_last_shuffle_bytes(choose(fetches))
        < get_last_shuffle_bytes(fetches.repartition("roster_id")) / 2
    )
    assert sorted(choose(fetches).collect()) == sorted(fetches.collect())


def test_packed_shuffle_preserves_edge_case_lineups():
    one = Decimal(1)
    many_players = [str(player) for player in range(300)]
    edge_cases = [
        (None, None),
        ([], {}),
        (None, {"a": one}),
        (["a"], None),
        (["b", None, "b", ""], {"": one, "a": None, "b": Decimal("-0.07")}),
        (["a", "absent"], {"a": one}),
        (["a,b"], {"a,b": one, "c": one}),
        (["a"], {"a": Decimal("327.68")}),
        (["a"], {"a": Decimal("-99999999.99")}),
        ([None], {"é": None}),
        (many_players[::-1], dict.fromkeys(many_players, one)),
    ]
    fetches = make_df(
        [("L", 1, n, 0, *lineup) for n, lineup in enumerate(edge_cases)],
        """league_id string, week int, roster_id int, fetched_at int,
        starters array<string>, players_points map<string, decimal(10,2)>""",
    )
    fetches = materialize(fetches)
    assert sorted(current_lineups(fetches).collect()) == sorted(fetches.collect())
    assert pack_players(fetches).filter("players_points IS NULL").count() == 6


def test_trades_avoid_shuffling_non_trade_payloads(awkward):
    awkward.horizon = broadcast(awkward.horizon)
    baseline_df = transactions.trade_legs(awkward.transactions)
    assert get_last_shuffle_bytes(awkward.trades) < get_last_shuffle_bytes(baseline_df)
    assert bag(awkward.trades) == bag(baseline_df)


@pytest.mark.parametrize("days", [-10_000, 10_000])
def test_latest_fetch_determines_transaction_type(awkward, days):
    fetches = awkward.feeds["league_transactions"]
    shifted_timestamp = timestamp_add("day", lit(days), "fetched_at")
    waiver_fetches = fetches.withColumns(
        {"type": lit("waiver"), "fetched_at": shifted_timestamp}
    )
    feeds = awkward.feeds.replacing(league_transactions=fetches.union(waiver_fetches))
    assert bag(LeagueTables(feeds).trades) == bag(awkward.trades if days < 0 else [])


def test_moves_are_shuffled_without_array_and_map_columns(awkward, awkward_dir):
    shuffled_cols = set(
        re.findall(r"partial_max_by\((\w+)#", get_final_plan(awkward.moves))
    )
    assert "notes" in shuffled_cols and not shuffled_cols & {
        "roster_ids",
        "adds",
        "drops",
        "metadata",
    }
    assert_matches_relation(awkward.moves, "free_agent_table", awkward_dir)


def test_estimate_input_bytes_handles_special_characters_in_path(spark, tmp_path):
    input_dir = tmp_path / "50% of a feed"
    spark.range(0, 1000, 1, 3).write.parquet(str(input_dir))
    expected_bytes = sum(file.stat().st_size for file in input_dir.glob("*.parquet"))
    assert estimate_input_bytes(spark.read.parquet(str(input_dir))) == expected_bytes
    assert estimate_input_bytes(spark.range(3)) == 0


@pytest.fixture
def lineup_tasks(awkward, monkeypatch) -> int:
    """Force the lineup task count above the session's core and partition counts, and return it."""
    input_bytes = estimate_input_bytes(awkward.feeds["matchups"])
    bytes_per_task = input_bytes // (
        awkward.settings.sparkSession.sparkContext.defaultParallelism + 20
    )
    monkeypatch.setattr(joins, "_INPUT_BYTES_PER_TASK", bytes_per_task)
    return -(-input_bytes // bytes_per_task)


def get_team_partition_counts(plan: str) -> list[int]:
    return [*map(int, re.findall(r"roster_id#\d+L, (\d+)\), REPARTITION", plan))]


def test_starter_results_scale_partitions_with_input_size(
    spark, awkward_dir, lineup_tasks
):
    starters = steps.starter_results(spark, awkward_dir)
    assert get_team_partition_counts(get_final_plan(starters)) == [lineup_tasks]
    assert_matches_relation(starters, "starter_results", awkward_dir)


def assert_broadcast_join_before_shuffle(plan: str, column: str) -> None:
    scan = re.search(rf"FileScan parquet \[[^\]]*{column}#", plan)
    assert "BroadcastHashJoin" in plan[: scan.start()].rpartition("Exchange")[2]


def test_results_unpack_lineups_once_and_scale_partitions_with_input_size(
    awkward, lineup_tasks
):
    plan = get_final_plan(awkward.results)
    assert get_team_partition_counts(plan) == [lineup_tasks]
    assert plan.count("map_from_arrays") == 1


def test_roster_stints_join_acquisitions_without_extra_shuffle(
    awkward, awkward_dir, lineup_tasks
):
    stints = player_usage.roster_stints(awkward.lineups, awkward.transactions)
    plan_above_scan = get_final_plan(stints).split("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1 and get_team_partition_counts(
        plan_above_scan
    ) == [lineup_tasks]
    assert_matches_relation(stints, "roster_stints", awkward_dir)
