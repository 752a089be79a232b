"""Tests for physical plan properties that affect cluster execution but not query results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64
from rosterlake.operators import player_usage, records, top_scores
from rosterlake.operators.fetches import latest_fetch
from rosterlake.operators.joins import tiled_join
from rosterlake.operators.keys import TEAM_WEEK_KEY
from rosterlake.operators.lineups import pair_opponents
from rosterlake.session import (
    apply_plan_settings,
    get_checkpoint_root,
    materialize,
    materialized,
    make_iteration_materializer,
)
from rosterlake.sources.files import Folder
from tests.helpers import assert_matches_relation, bag, make_df


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_scans_with_column(plan: str, column: str) -> list[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [scan for scan in scans if f"{column}#" in scan]


def find_first_scan_line(df, column: str) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(
        line for line in plan.splitlines() if find_scans_with_column(line, column)
    )


def make_single_matchup(spark, num_teams: int):
    return spark.range(num_teams).selectExpr(
        "'L' AS league_id",
        "2024 AS season",
        "1 AS week",
        "1 AS matchup_id",
        *[f"id AS {name}" for name in ("roster_id", "user_id", "username", "points")],
    )


@pytest.fixture(autouse=True)
def whole_plans_without_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "report", [pair_opponents, records.season_records, top_scores.contenders]
)
def test_reports_reusing_scores_scan_lineups_once(awkward, report):
    assert (
        len(
            find_scans_with_column(
                get_final_plan(report(awkward.scores)), "players_points"
            )
        )
        == 1
    )


def test_max_week_filter_is_pushed_down_to_scan(awkward):
    assert "LessThanOrEqual(week,10)" in find_first_scan_line(
        awkward.results, "players_points"
    )


def test_results_shuffle_lineups_once(awkward):
    plan_above_scan = get_final_plan(awkward.results).split("FileScan")[0]
    assert "max_by(players_points" in plan_above_scan
    assert plan_above_scan.count("Exchange") == 1


def test_trades_are_scanned_once_with_metadata_pruned(awkward):
    (scan,) = find_scans_with_column(get_final_plan(awkward.trades), "transaction_id")
    assert "metadata" not in scan


def test_deduplication_partially_aggregates_before_shuffle(awkward):
    plan = get_final_plan(latest_fetch(awkward.feeds["matchups"], TEAM_WEEK_KEY))
    assert "partial_max_by" in plan.split("Exchange")[1]


def test_skewed_user_id_triggers_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    wins = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("user_id"),
        xxhash64("id").alias("league_id"),
        lit(1).alias("weekly_wins"),
    )
    assert "skew=true" in get_final_plan(top_scores.with_career_wins(wins))


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    def make_skewed_df(value_col):
        key = when(col("id") < 200, 0).otherwise(col("id") + len(value_col))
        return spark.range(300).select(key.alias("key"), col("id").alias(value_col))

    joined = tiled_join(
        make_skewed_df("one"), make_skewed_df("other"), ["key"], band_rows=20
    )
    assert bag(joined) == bag(
        make_skewed_df("one").join(make_skewed_df("other"), "key")
    )
    rows_per_partition = bag(joined.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_pruning_oversized_lineups_preserves_starter_pairs(awkward, awkward_dir):
    pairs = player_usage.starter_pairs(awkward.lineups, usual_starters=2)
    assert_matches_relation(pairs, "starter_pairs", awkward_dir)


def test_oversized_lineup_avoids_quadratic_pair_generation():
    rosters = [["1", "2"], [str(player) for player in range(20_000)]]
    lineups = make_df(
        [
            ("L", 1, n, 2024, ids, dict.fromkeys(ids, 1))
            for n, ids in enumerate(rosters)
        ],
        """league_id string, week int, roster_id int, season int,
        starters array<string>, players_points map<string, int>""",
    )
    assert bag(player_usage.starter_pairs(lineups)) == bag(
        [(2024, "1", "2", 2, 2, 2, 1.0, 1.0)]
    )


def test_large_matchup_pairing_is_distributed_across_partitions(spark):
    pairs = pair_opponents(materialize(make_single_matchup(spark, 2000)))
    checksum = F.sum(col("roster_id_root") * col("points_challenger"))
    partition_stats = (
        pairs.groupBy(spark_partition_id()).agg(count("*"), checksum).collect()
    )
    _, counts, checksums = zip(*partition_stats)
    assert sum(counts) == 2000 * 1999 and max(counts) < sum(counts) / 4
    assert sum(checksums) == sum(range(2000)) ** 2 - sum(n * n for n in range(2000))


def test_standings_and_top_scorer_scale_to_league_wide_matchup(spark):
    num_teams = 200_000
    runner_up = (
        records.league_standings(make_single_matchup(spark, num_teams))
        .filter("position = 2")
        .first()
    )
    assert (runner_up.roster_id, runner_up.wins, runner_up.losses) == (
        num_teams - 2,
        num_teams - 2,
        1,
    )
    assert bag(
        top_scores.contenders(make_single_matchup(spark, num_teams)).select("points")
    ) == {(num_teams - 1,): 1}


def test_iteration_materializer_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_root(spark))
    checkpoint = make_iteration_materializer(spark)
    initial_count = len(checkpoint_dir.names())
    state = spark.range(1)
    for _ in range(3):
        state = checkpoint(state.withColumn("id", col("id") + 1))
    assert bag(state) == {(3,): 1} and len(checkpoint_dir.names()) == initial_count + 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_root(spark).removeprefix("file:") in file for file in files
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    checkpoint_dir = Folder(spark, get_checkpoint_root(spark))
    with materialized(spark, spark.range(3)) as df:
        table_dir = df.inputFiles()[0].split("/")[-3]
        assert df.count() == 3 and checkpoint_dir.contains(table_dir)
    assert not checkpoint_dir.contains(table_dir)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_plan_settings_preserve_user_overrides(spark, configure):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    apply_plan_settings(spark)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
